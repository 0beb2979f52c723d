"""Replacing personal data by surrogates of the same kind.

Each detected value is replaced by one that a secret key derives from it:
an address by an address, a number by a number written the same way, a name by
a name of the same gender and script. A value gets the same surrogate wherever
it occurs, so references stay intact, and different values get different ones.
Numbers are permuted within their length, so two of them never meet. Other
surrogates are built from a hash; before any text is changed, the values of the
whole corpus are checked for shared surrogates, and if there are any, all are
drawn anew and longer.

Detected are e-mail addresses, names after a title and every other mention of
their parts in the same text, secrets after a word such as
``token``, long hexadecimal strings, IPv4 and IPv6 addresses, IBANs in one piece or
in groups of four, card numbers in one piece or grouped 4-4-4-4, 4-6-5 or 4-6-4,
phone numbers, and identity numbers written 3-2-4.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.expressions import let
from jobmart.llm.storage import stored

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|Κυρία"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н|Κύριος"
SECRET = r"""(?i:token|secret|password|passwd|api[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""

# Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK|MN", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{countries})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                for n, countries in IBAN_LENGTHS.items())

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "person": rf"(?<!\p{{L}})(?:{FEMALE}|{MALE}|Dr|Prof)\.? \p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,3}}",
    "secret": SECRET + r"[\p{L}\p{N}+/_=.-]{8,}",
    "hex": r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?=[0-9a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
            r"|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:]|\.\d)",
    "iban": rf"(?<![\p{{L}}\p{{N}}])(?:{IBAN})(?![\p{{L}}\p{{N}}])",
    "card": r"(?<![\p{L}\p{N}])(?:\d{4}([ -])(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{4,5})|\d{13,19})(?!\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,5}){2,5}(?!\d)",
    "id": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"\1", r"[ -]")
# Country calling codes by their first digits; all others have three digits.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Where a word begins or ends; names may hold hyphens.
NAME_EDGE = r"(?<=[\p{L}-])(?![\p{L}-])|(?<![\p{L}-])(?=[\p{L}-])"
# No pattern matches a text with neither one of these characters nor a title.
MARKS = r"[@=:\d]"
TITLES = [*FEMALE.split("|"), *MALE.split("|"), "Dr", "Prof"]

# Consonants of each script with its vowels; a name is written in syllables of both.
SCRIPTS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстфхж", "аеио"),
    r"\p{IsGreek}": ("βγδζθκλμνξπρστφχ", "αειο"),
    ".": ("bdfghklmnprstvwz", "aeio"),
}
ROUNDS = 4


def _number(digest: Column, start: Column | int, digits: int) -> Column:
    """Hexadecimal digits of a digest as a number."""
    return F.conv(F.substring(digest, start, digits), 16, 10).cast("bigint")


class Surrogates:
    """Column expressions that derive surrogates under one key."""

    def __init__(self, key: str, attempt: int = 0):
        self.key, self.attempt = f"{key}/{attempt}", attempt

    def digest(self, kind: str, *values: Column) -> Column:
        return F.sha2(F.concat_ws("\0", F.lit(self.key), F.lit(kind), *[v.cast("string") for v in values]), 256)

    def permuted(self, kind: str, a: Column, b: Column, of_a: Column, of_b: Column) -> Column:
        """Two numbers below ``of_a`` and ``of_b``, jointly permuted: each in turn is shifted by a hash of the other."""
        def turn(pair: Column, n: Column) -> Column:
            shift = _number(self.digest(kind, n, pair["b"], pair["of_b"]), 1, 14)
            return F.struct(pair["b"].alias("a"), ((pair["a"] + shift) % pair["of_a"]).alias("b"),
                            pair["of_b"].alias("of_a"), pair["of_a"].alias("of_b"))

        start = F.struct(*[v.cast("bigint").alias(n) for n, v in (("a", a), ("b", b), ("of_a", of_a), ("of_b", of_b))])
        return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)

    def digits(self, kind: str, digits: Column) -> Column:
        """A digit string permuted among those of its length (up to 30 digits)."""
        half = (F.length(digits) / 2).cast("int")
        left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.length(digits))
        size = lambda text: F.concat(F.lit("1"), F.repeat(F.lit("0"), F.length(text))).cast("bigint")
        number = lambda text: F.when(text == "", 0).otherwise(text.cast("bigint"))
        return let(self.permuted(kind, number(left), number(right), size(left), size(right)), lambda p: F.concat(
            F.when(half > 0, F.lpad(p["a"].cast("string"), half, F.lit("0"))).otherwise(""),
            F.lpad(p["b"].cast("string"), F.length(digits) - half, F.lit("0"))))

    def formatted(self, kind: str, value: Column, kept: Column, change: Callable[[Column], Column]) -> Column:
        """``value`` with the digits after the first ``kept`` changed and all other characters in place."""
        old = F.regexp_replace(value, r"\D", "")
        new = F.concat(F.substring(old, F.lit(1), kept), change(F.substring(old, kept + 1, F.length(old))))
        between = F.split(value, r"\d", -1)
        return let(new, lambda n: F.array_join(F.transform(
            between, lambda text, i: F.concat(text, F.substring(n, i + 1, F.lit(1)))), ""))

    def card(self, digits: Column) -> Column:
        """Card digits whose check digit is right if and only if it was."""
        def check(body: Column) -> Column:
            doubled = lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)).otherwise(d.cast("int"))
            return F.aggregate(F.transform(F.split(F.reverse(body), ""), doubled), F.lit(0), lambda s, d: s - d)

        body, last = F.substring(digits, F.lit(1), F.length(digits) - 1), F.substring(digits, -1, 1).cast("int")
        return let(self.digits("card", body), lambda new: F.concat(
            new, F.pmod(last - check(body) + check(new), F.lit(10)).cast("string")))

    def iban(self, value: Column) -> Column:
        """An IBAN of the same country and layout whose check digits are right if and only if they were."""
        def check(iban: Column) -> Column:
            moved = F.replace(F.concat(F.substring(iban, 5, 99), F.substring(iban, 1, 2), F.lit("00")), F.lit(" "), F.lit(""))
            rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(
                c <= "9", r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97)
            return F.lpad((98 - rest).cast("string"), 2, F.lit("0"))

        def lettered(new: Column) -> Column:
            shift = _number(self.digest("iban", F.regexp_replace(F.substring(new, 5, 99), r"\D", "")), 1, F.lit(2)) % 25 + 1
            turned = lambda c: F.when(c < "A", c).otherwise(F.char((F.ascii(c) - 65 + shift) % 26 + 65))
            return F.concat(F.substring(new, 1, 4), F.array_join(F.transform(F.split(F.substring(new, 5, 99), ""), turned), ""))

        def checked(new: Column) -> Column:
            old = F.substring(value, 3, 2)
            return let(F.struct(check(value).alias("was"), check(new).alias("now")), lambda c: F.concat(
                F.substring(new, 1, 2), F.when(old == c["was"], c["now"]).when(old == c["now"], c["was"]).otherwise(old),
                F.substring(new, 5, 99)))

        return let(let(self.formatted("iban", value, F.lit(2), lambda d: self.digits("iban", d)), lettered), checked)

    def word(self, kind: str, value: Column, syllables: int, like: Column | None = None) -> Column:
        """A pronounceable word fixed by the value, in the script of ``like``."""
        def spelled(consonants: str, vowels: str) -> Column:
            table = F.split(F.lit(" ".join(c + v for c in consonants for v in vowels)), " ")
            return let(self.digest(kind, value), lambda d: F.array_join(F.transform(
                F.sequence(F.lit(0), F.lit(syllables + self.attempt - 1)),
                lambda i: F.element_at(table, (_number(d, i * 2 + 1, F.lit(2)) % 64 + 1).cast("int"))), ""))

        if like is None:
            return spelled(*SCRIPTS["."])
        return F.coalesce(*[F.when(F.regexp_like(like, F.lit(p)), spelled(*letters)) for p, letters in SCRIPTS.items()])

    def person(self, value: Column) -> Column:
        """The title as it was, given names of the same gender, and a surname fixed by the surname alone."""
        title = F.regexp_substr(value, F.lit(r"^\S+ "))
        names = F.split(F.substring(value, F.length(title) + 1, F.length(value)), " ")
        female = F.regexp_like(title, F.lit(FEMALE)) | (
            ~F.regexp_like(title, F.lit(MALE)) & F.regexp_like(F.element_at(names, 1), F.lit("[aаα]$")))

        def name(old: Column, i: Column) -> Column:
            ending = F.coalesce(*[F.when(F.regexp_like(old, F.lit(p)), F.when(female, vowels[0]).otherwise(vowels[3]))
                                  for p, (_, vowels) in SCRIPTS.items()])
            given = F.concat(self.word("given", old, 5, old), F.substring(old, 0, 0), ending)
            return F.initcap(F.when(i < F.size(names) - 1, given).otherwise(self.word("surname", old, 7, old)))

        return F.concat(title, F.array_join(F.transform(names, name), " "))

    def secret(self, text: Column) -> Column:
        """Hexadecimal digits, or for a short secret letters and digits; each new draw is longer."""
        length = F.length(text) + 4 * self.attempt
        digest = self.digest("secret", text)
        short = F.translate(F.base64(F.unhex(digest)), "+/=", "xy")
        return F.when(length < 16, F.substring(short, F.lit(1), length)).otherwise(
            F.substring(F.repeat(digest, 1 + F.floor(length / 64).cast("int")), F.lit(1), length))

    def of(self, value: Column) -> Column:
        """The surrogate of a match of any pattern."""
        is_a = lambda kind: F.regexp_like(value, F.lit(f"^(?:{PATTERNS[kind]})$"))
        lower = F.lower(value)
        email = F.concat(self.word("local", lower, 6), F.lit("."), self.word("part", lower, 6), F.lit("@"),
                         self.word("domain", F.substring_index(lower, "@", -1), 4), F.lit(".example.org"))
        prefix = F.regexp_substr(value, F.lit(f"^{SECRET}"))
        plain = F.substring(value, F.length(prefix) + 1, F.length(value))
        hidden = lambda text: F.substring(F.repeat(self.digest("secret", text), 1 + F.floor(F.length(text) / 64).cast("int")),
                                          F.lit(1), F.length(text))
        octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
        side = F.lit(65536)
        ip = let(octets, lambda o: let(self.permuted("ip", o[0] * 256 + o[1], o[2] * 256 + o[3], side, side), lambda p: F.concat_ws(
            ".", *[F.floor(p[h] / 256).cast("string") if high else (p[h] % 256).cast("string") for h in "ab" for high in (True, False)])))
        ipv6 = let(self.digest("ipv6", lower), lambda d: F.concat(
            F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(d, 4 * k + 1, 4)) for k in range(6)]))
        country = F.when(F.startswith(value, F.lit("+")), F.length(F.regexp_substr(
            F.regexp_replace(value, r"\D", ""), F.lit(CALLING_CODE)))).otherwise(0)
        return (F.when(is_a("email"), email)
                .when(is_a("person"), self.person(value))
                .when(is_a("secret"), F.concat(prefix, self.secret(plain)))
                .when(is_a("hex"), hidden(lower))
                .when(is_a("ip"), ip)
                .when(is_a("ipv6"), ipv6)
                .when(is_a("iban"), self.iban(value))
                .when(is_a("card"), self.formatted("card", value, F.lit(0), self.card))
                .otherwise(self.formatted("phone", value, country, lambda d: self.digits("phone", d))))


def _found(text: Column) -> Column:
    """All values in a text, in order; most texts are settled by a look for marks and titles."""
    likely = F.regexp_like(text, F.lit(MARKS))
    for title in TITLES:
        likely = likely | F.contains(text, F.lit(title))
    return F.coalesce(F.when(likely, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))), F.array().cast("array<string>"))


def collision_free(docs: DataFrame, key: str, text_col: str = "text") -> Surrogates:
    """The first draw in which no two values of the corpus share a surrogate and none keeps its own."""
    values = stored(docs.select(F.explode(_found(F.col(text_col))).alias("value")).distinct())
    for attempt in count():
        drawn = Surrogates(key, attempt)
        pairs = values.select(F.lower("value").alias("value"), F.lower(drawn.of(F.col("value"))).alias("surrogate")).distinct()
        clashes = pairs.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("value") == F.col("surrogate")).alias("kept"))
        if clashes.filter("n > 1 or kept").isEmpty():
            return drawn


def mentions(text: Column, known: Column) -> Column:
    """``text`` with the words that are one of the ``known`` names replaced as they were there."""
    replaced = F.transform(F.split(text, NAME_EDGE, -1), lambda word: F.coalesce(
        F.get(known["new"], (F.array_position(known["old"], word) - 1).cast("int")), word))
    return F.when(F.size(known["old"]) > 0, F.array_join(replaced, "")).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text and the number of values replaced in ``n_replaced``.

    Texts without personal data stay as they are, null ones null; all other
    columns are kept, except one named ``n_replaced``. Equal texts stay equal.
    """
    drawn = collision_free(docs, key, text_col)
    text = F.col(text_col)

    def rewritten(found: Column) -> Column:
        def joined(new: Column) -> Column:
            persons = F.filter(F.arrays_zip(found.alias("old"), new.alias("new")), lambda p: F.regexp_like(p["old"], F.lit(f"^(?:{PATTERNS['person']})$")))
            names = lambda side: F.flatten(F.transform(persons, lambda p: F.slice(F.split(p[side], " "), 2, 9)))
            return let(F.struct(names("old").alias("old"), names("new").alias("new")), lambda known: F.array_join(F.zip_with(
                F.split(text, ANY, -1), new, lambda between, v: F.concat(mentions(between, known), F.coalesce(v, F.lit("")))), ""))

        return F.struct(F.size(found).alias("n"), F.when(
            F.size(found) > 0, let(F.transform(found, drawn.of), joined)).otherwise(text).alias("text"))

    changed = docs.withColumn("__changed", let(_found(text), rewritten))
    return changed.withColumns({text_col: F.col("__changed.text"), "n_replaced": F.col("__changed.n")}).drop("__changed")
