"""Personal data and secrets in texts, replaced by made-up values of the same kind and form.

The same value gets the same replacement wherever it stands, so references
stay intact; different values never share one. Replacements follow from a
secret key. Those that coincide with each other, or with a value found in the
texts, are drawn again until none does.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlytics.llm.tables import free_name, stored

#: Titles before a person's name, by the gender that a replaced given name should suggest.
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Don", "Signor", "Господин", "Κύριος")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Doña", "Signora", "Госпожа", "Κυρία")

#: Titles that tell no gender; the given names after them are replaced like those after a male title.
OTHER_TITLES = ("Dr", "Doctor", "Prof", "Professor", "Rev", "Judge", "Доктор", "Δρ")

#: A label can begin with further words, as in DB_PASSWORD; they are read from the first one on.
_FIRST_WORDS = r"(?:(?<![\p{L}\p{N}_-])[\p{L}\p{N}_-]*?[_-])?"
_SECRET_LABEL = rf"{_FIRST_WORDS}(?:password|passwd|pwd|secret|token|api[ _-]?key|access[_-]?key|authorization)[\"']?[ \t]{{0,3}}[=:][ \t]{{0,3}}[\"']?(?:(?:bearer|basic|token)[ \t]{{1,3}})?"
_TITLE = rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.? "

#: What each kind of value looks like. Earlier kinds win where two could begin at one place.
PATTERNS = {
    "secret": rf"(?i:{_SECRET_LABEL})[^\s\"']{{6,}}+",
    "email": r"\b[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "name": rf"(?<![\p{{L}}\p{{N}}]){_TITLE}\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+){{0,2}}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "address6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # A whole row of numbers, up to one that begins an e-mail or IP address or a phone number with dots.
    "card": r"(?<![\d-])(?=\d(?:[ -]?\d){12})\d++(?:[ -]\d++(?!\.\d{1,3}\.\d|[A-Za-z0-9._%+-]*+@))*+",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<!\w)0\d{2,4}[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
}
#: All kinds at once. The checks for a word's beginning and for what can follow come first: they settle most places.
#: Names of mailboxes and labels have at most 80 characters, so that long runs of dots or hyphens take no longer than others.
ANY_PATTERN = (
    r"(?<![\p{L}\p{N}_])(?=[0-9+(]|\p{Lu}|[\p{L}\p{N}._%+-]{1,80}+(?:@|[\"']?[ \t]{0,3}[=:]| (?i:key)[\"']?[ \t]{0,3}[=:]))"
    rf"(?:{'|'.join(PATTERNS.values())})"
)

#: Letters that replaced names are built from, by script: a class that tells the script, vowels, consonants.
_SCRIPTS = {
    "Cyrillic": (r"^\p{IsCyrillic}", "аеиоу", "бвгдклмнпрст"),
    "Greek": (r"^\p{IsGreek}", "αειου", "βγδκλμνπρστ"),
    "Latin": ("", "aeiou", "bdfgklmnprstv"),
}

#: What characters outside ASCII in a secret are drawn from: a class that tells them, and characters of their kind.
_ALPHABETS = (
    (r"[\p{IsCyrillic}&&\p{Lu}]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    (r"[\p{IsCyrillic}&&\p{L}]", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"[\p{IsGreek}&&\p{Lu}]", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
    (r"[\p{IsGreek}&&\p{L}]", "αβγδεζηθικλμνξοπρστυφχψω"),
    (r"[\p{IsArabic}&&\p{L}]", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"),
    (r"[\p{IsHebrew}&&\p{L}]", "אבגדהוזחטיכלמנסעפצקרשת"),
    (r"[\p{IsDevanagari}&&\p{L}]", "कखगघचछजझटठडढणतथदधनपफबभमयरलवशषसह"),
    (r"[\p{IsThai}&&\p{L}]", "กขคงจฉชซญดตถทธนบปผพฟภมยรลวสหอ"),
    (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめもやゆよらりるれろわ"),
    (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワ"),
    (r"\p{IsHangul}", "가나다라마바사아자차카타파하고노도로모보소오조초코토포호구누두루무부수우주추쿠투푸후"),
    (r"\p{IsHan}", "山川水火木金土日月天人口手足目耳心力田石竹米糸貝車雨風花草虫魚鳥馬牛羊犬"),
    (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
    (r"\p{N}", "0123456789"),
)
_SYMBOLS = "!#$%&*+-.:;=?@^_~"
#: A secret that is hidden already, with the punctuation after it.
_MASKED = r"^[*＊∗•●○·∙.…_#█■-]+[,;:)\]}>]*$"


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def _has_check_digit(number: Column) -> Column:
    """Whether the last digit is the one that card numbers must end with."""
    return F.call_function("luhn_check", F.regexp_replace(number, "[^0-9]", ""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often `use` needs it, also for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _part(before: Column, kind: Column | str, value: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(before.alias("before"), kind.alias("kind"), value.alias("value"))


def _is_card(number: Column) -> Column:
    return number.rlike(r"^\d(?:[ -]?\d){12,18}$") & _has_check_digit(number)


def _parts_of_row(row: Column) -> Column:
    """The values in a row of numbers with single spaces or hyphens between them, from left to right.

    Values begin and end where a number does. Cards inside a row have no group
    of fewer than three digits, so that tables of small numbers stay.
    """

    def text(numbers: Column, begin: Column, size: Column) -> Column:
        return F.array_join(F.slice(numbers, begin, size), "")

    def kind(value: Column) -> Column:
        return (
            F.when(value.rlike(_whole(PATTERNS["identity"])), "identity")
            .when(value.rlike(_whole(PATTERNS["phone"])), "phone")
            .when(value.rlike(r"^\d{3,}(?:[ -]\d{3,})*$") & _is_card(value), "card")
        )

    def first_value(numbers: Column, at: Column) -> Column:
        """The shortest value that begins with this number; a card has at most 19 digits."""
        sizes = F.sequence(F.lit(1), F.least(F.lit(7), F.size(numbers) - at + 1))
        found = F.transform(
            sizes,
            lambda size: _once(
                F.regexp_replace(text(numbers, at, size), "^[ -]", ""),
                lambda value: F.struct(at.alias("at"), (at + size).alias("end"), kind(value).alias("kind"), value.alias("value")),
            ),
        )
        return F.filter(found, lambda v: v["kind"].isNotNull())

    def chosen(numbers: Column) -> Column:
        """Of values that overlap, the one that begins first."""
        found = F.flatten(F.transform(F.sequence(F.lit(1), F.size(numbers)), lambda at: F.slice(first_value(numbers, at), 1, 1)))
        none = F.array().cast("array<struct<at: int, end: int, kind: string, value: string>>")
        return F.aggregate(
            found,
            none,
            lambda kept, v: F.when(v["at"] >= F.coalesce(F.try_element_at(kept, F.lit(-1))["end"], F.lit(1)), F.concat(kept, F.array(v))).otherwise(kept),
        )

    def parts(numbers: Column, values: Column) -> Column:
        def with_text_before(v: Column, i: Column) -> Column:
            begin = F.when(i > 0, F.get(values, i - 1)["end"]).otherwise(F.lit(1))
            separator = F.regexp_extract(F.get(numbers, v["at"] - 1), "^[ -]?", 0)
            return _part(F.concat(text(numbers, begin, v["at"] - begin), separator), v["kind"], v["value"])

        end = F.coalesce(F.try_element_at(values, F.lit(-1))["end"], F.lit(1))
        rest = _part(F.lit(""), F.lit(None).cast("string"), text(numbers, end, F.size(numbers)))
        return F.concat(F.transform(values, with_text_before), F.array(rest))

    return _once(
        F.regexp_extract_all(row, F.lit(r"[ -]?\d+"), F.lit(0)),
        lambda numbers: _once(chosen(numbers), lambda values: parts(numbers, values)),
    )


def _parts(match: Column) -> Column:
    """The values in one match: (before, kind, value); `before` is text that stays.

    Long numbers whose check digit is wrong are no card numbers; what no other
    value in them covers has no kind.
    """
    label = F.regexp_extract(match, rf"^(?i:{_SECRET_LABEL})", 0)
    title = F.regexp_extract(match, rf"^{_TITLE}", 0)
    words = F.split(F.substring(match, F.length(title) + 1, F.length(match)), " ")
    given = F.when(F.rtrim(F.replace(title, F.lit("."), F.lit(""))).isin(*FEMALE_TITLES), "female name").otherwise("male name")
    names = F.transform(
        words,
        lambda word, i: _part(
            F.when(i == 0, title).otherwise(F.lit(" ")), F.when(i == F.size(words) - 1, "family name").otherwise(given), word
        ),
    )
    kind = reduce(
        lambda rest, k: F.when(match.rlike(_whole(PATTERNS[k])), k).otherwise(rest),
        reversed([k for k in PATTERNS if k not in ("secret", "name")]),
        F.lit("phone"),
    )
    after_label = F.substring(match, F.length(label) + 1, F.length(match))
    secret = F.when(~after_label.rlike(_MASKED), "secret")
    return (
        F.when(label != "", F.array(_part(label, secret, after_label)))
        .when(title != "", names)
        .when((kind == "card") & ~_is_card(match), _parts_of_row(match))
        .otherwise(F.array(_part(F.lit(""), kind, match)))
    )


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), (number % len(letters) + 1).cast("int"), F.lit(1))


def _replacement(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A made-up value of the same kind and form, fixed by the key, the value and the attempt."""
    seed = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, attempt.cast("string")), 256)
    return _once(seed, lambda seed: _drawn(kind, value, attempt, seed))


def _drawn(kind: Column, value: Column, attempt: Column, seed: Column) -> Column:
    def number(i: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat(seed, F.lit("#"), i.cast("string")), 256), 1, 4), 16, 10).cast("int")

    letters_and_digits = F.length(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))
    facts = F.struct(
        F.split(value, "").alias("characters"),
        value.rlike("^[0-9a-fA-F:]+$").alias("hexadecimal"),
        (F.length(value) - F.locate(".", F.reverse(value))).alias("last_dot"),
        ((kind == "secret") & (2 * letters_and_digits < F.length(value))).alias("symbolic"),
        ((kind == "phone") & value.startswith("+")).alias("international"),
    )

    def same_form(letter: Column, i: Column, facts: Column) -> Column:
        after_digit = (i > 0) & F.get(facts["characters"], i - 1).rlike("[0-9]")
        stays = ((kind == "email") & (i >= facts["last_dot"])) | (facts["international"] & (i < 3)) | (
            (kind.isin("card", "account")) & (i == 0)
        )
        other = F.when(facts["symbolic"], _pick(_SYMBOLS, number(i))).otherwise(letter)
        for script, letters in reversed(_ALPHABETS):
            other = F.when(letter.rlike(script), _pick(letters, number(i))).otherwise(other)
        return (
            F.when(stays, letter)
            .when(letter.rlike("[1-9]") & ~after_digit, _pick("123456789", number(i)))
            .when(letter.rlike("[0-9]"), _pick("0123456789", number(i)))
            .when(~letter.rlike("[a-zA-Z]"), other)
            .when(facts["hexadecimal"] & letter.rlike("[a-z]"), _pick("abcdef", number(i)))
            .when(facts["hexadecimal"], _pick("ABCDEF", number(i)))
            .when(letter.rlike("[a-z]"), _pick("abcdefghijklmnopqrstuvwxyz", number(i)))
            .otherwise(_pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", number(i)))
        )

    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (number(i) % 254 + 1).cast("string")), ".")
    length = F.greatest(F.length(value), F.lit(4)) + F.least(attempt, F.lit(20))

    def name(vowels: str, consonants: str) -> Column:
        body = F.array_join(
            F.transform(
                F.sequence(F.lit(0), length - 2),
                lambda i: F.when((length - i) % 2 == 0, _pick(consonants, number(i))).otherwise(_pick(vowels, number(i))),
            ),
            "",
        )
        end = F.when(kind == "female name", F.lit(vowels[0])).otherwise(_pick(consonants, number(length - 1)))
        return F.concat(body, end)

    number_like = _once(
        facts, lambda facts: F.array_join(F.transform(facts["characters"], lambda letter, i: same_form(letter, i, facts)), "")
    )
    # Short forms can run out of different values; after a few attempts they grow by some digits.
    more = F.array_join(
        F.transform(F.sequence(F.lit(0), F.least(attempt - 5, F.lit(20))), lambda i: _pick("0123456789", number(i + 1_000_000))), ""
    )
    more = F.when((attempt >= 5) & kind.isin("email", "phone", "secret"), more).otherwise(F.lit(""))
    digits = F.array(*[F.lit(str(d)) for d in range(10)])
    card = _once(
        F.substring(number_like, F.lit(1), F.length(value) - 1),
        lambda start: F.concat(start, F.filter(digits, lambda d: _has_check_digit(F.concat(start, d)))[0]),
    )
    names = reduce(
        lambda rest, s: F.when(value.rlike(s[0]), name(*s[1:])).otherwise(rest), reversed(list(_SCRIPTS.values())), F.lit("")
    )
    cased = F.when(value == F.upper(value), F.upper(names)).otherwise(
        F.concat(F.upper(F.substring(names, F.lit(1), F.lit(1))), F.substring(names, F.lit(2), length))
    )
    return (
        F.when(kind.endswith("name"), cased)
        .when(kind == "address", octets)
        .when((kind == "card") & _has_check_digit(value), card)
        .when(kind == "email", F.concat(more, number_like))
        .otherwise(F.concat(number_like, more))
    )


def assign_replacements(values: DataFrame, key: str, most_attempts: int = 50) -> DataFrame:
    """(kind, value, replacement) for distinct (kind, value) rows; no two values share a replacement.

    Nor is any replacement a value that occurs in the same table. Values that
    lose a coincidence draw again; the least value keeps its replacement.
    """

    def drawn(df: DataFrame) -> DataFrame:
        made = _replacement(F.col("kind"), F.col("value"), F.col("attempt"), key)
        return stored(df.withColumn("replacement", made), "replacements")

    current = drawn(values.select("kind", "value", F.lit(0).alias("attempt")))
    for _ in range(most_attempts):
        holders = current.groupBy("replacement").agg(F.min(F.struct("kind", "value")).alias("holder"))
        real = current.select(F.col("value").alias("replacement"), F.lit(True).alias("real")).distinct()
        checked = current.join(holders, "replacement").join(real, "replacement", "left")
        clash = F.coalesce("real", F.lit(False)) | (F.struct("kind", "value") != F.col("holder"))
        clashes = checked.where(clash).select("kind", "value", F.lit(1).alias("again"))
        if clashes.isEmpty():
            return current.drop("attempt")
        again = current.join(clashes, ["kind", "value"], "left")
        current = drawn(again.select("kind", "value", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))
    raise RuntimeError(f"values still share replacements after {most_attempts} attempts")


def session_key(spark: SparkSession) -> str:
    """The key that the session sets as spark.chartlytics.surrogateKey; without one, a new random key.

    With a key of its own each run gives other replacements, which nobody can
    test guesses against. Set one to get the same replacements again.
    """
    return spark.conf.get("spark.chartlytics.surrogateKey", None) or secrets.token_hex(32)


def _with_names_replaced(text: Column, names: Column) -> Column:
    """The text with every word that is one of the names replaced; `names` maps them."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}-]+|[^\p{L}\p{M}-]+"), F.lit(0))
    return F.when(names.isNull(), text).otherwise(F.array_join(F.transform(words, lambda word: F.coalesce(F.try_element_at(names, word), word)), ""))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Replace personal data and secrets in the texts and add how many values were replaced.

    Kinds: e-mail and IP addresses, phone, card, account and identity numbers,
    secrets after a label such as `password=`, and names after a title, each also
    where it stands alone elsewhere in the same text. Card
    numbers have a right check digit, before and after; other long numbers stay
    as they are, and so do secrets that are masked already. Digits stay digits
    and letters letters of the same case; names keep their script, and given names the gender of the title. Null texts stay null. Equal texts
    are worked on once. A column named like `count_col` is replaced.
    """
    docs = docs.drop(count_col)
    one, two, matched, made, named = (free_name(n, docs) for n in ("_text_a", "_text_b", "_matches", "_made", "_names"))
    text = F.col(text_col)
    has_any = F.coalesce(text.rlike(ANY_PATTERN), F.lit(False))
    keyed = stored(
        docs.where(has_any)
        .withColumn(one, F.xxhash64(text))
        .withColumn(two, F.hash(text))
        .withColumn(matched, F.regexp_extract_all(text_col, F.lit(ANY_PATTERN), F.lit(0))),
        "texts-with-personal-data",
    )
    matches = (
        keyed.groupBy(one, two)
        .agg(F.first(matched).alias("matches"))
        .select(one, two, F.posexplode("matches").alias("at", "match"))
        .select(one, two, "at", F.posexplode(_parts(F.col("match"))).alias("part", "found"))
        .select(one, two, "at", "part", "found.*")
    )
    matches = stored(matches, "personal-data")
    replacements = assign_replacements(matches.where("kind is not null").select("kind", "value").distinct(), key)
    new = F.concat("before", F.coalesce("replacement", "value")).alias("new")
    by_text = (
        matches.join(replacements, ["kind", "value"], "left")
        .groupBy(one, two, "at")
        .agg(
            F.array_sort(F.collect_list(F.struct("part", new))).alias("parts"),
            F.count("replacement").alias("n"),
        )
        .groupBy(one, two)
        .agg(F.array_sort(F.collect_list(F.struct("at", F.array_join("parts.new", "").alias("new"), "n"))).alias(made))
    )
    names = (
        matches.where("kind like '%name' and length(value) > 1")
        .join(replacements, ["kind", "value"])
        .groupBy(one, two, "value")
        .agg(F.min("replacement").alias("new"))
        .groupBy(one, two)
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias(named))
    )
    by_text = by_text.join(names, [one, two], "left")
    between = F.transform(F.split(text, ANY_PATTERN, -1), lambda part: _with_names_replaced(part, F.col(named)))
    whole = F.array_join(F.zip_with(between, F.col(f"{made}.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    count = F.aggregate(f"{made}.n", F.lit(0).cast("bigint"), lambda a, b: a + b)
    replaced = keyed.drop(matched).join(by_text, [one, two]).withColumn(count_col, count).withColumn(text_col, whole)
    return docs.where(~has_any).withColumn(count_col, F.lit(0).cast("bigint")).unionByName(replaced.select(*docs.columns, count_col))
