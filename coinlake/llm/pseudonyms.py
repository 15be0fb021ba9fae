"""Format-preserving pseudonyms for personal data in texts.

Phone, card, account and identity numbers, IP addresses, dates, mail addresses
and access keys are replaced by others of the same format. The replacement is a
keyed permutation (a Feistel network over the value's own letters and digits), so
equal values get equal pseudonyms in every document, also where one is written
with other spaces or signs, different values stay different, and a holder of the
key can restore them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8  # even, so that both halves end where they began

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
KEY = r"(?:AKIA|ASIA)[A-Z0-9]{16}"
SECRET = r"""(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?["']?[A-Za-z0-9_+/-]{8,}"""
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"(?:19|20)\d\d-\d\d-\d\d"
# IBANs in one piece, or in fours; of those only the first may lack a digit, so
# that words in capitals after the number don't count as its end.
ACCOUNT = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z0-9]{1,3})?)"
CARD = r"\d(?:[ -]?\d){12,18}"
IDENTITY = r"\d{3}-\d\d-\d{4}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}"
#: What may be personal; numbers not inside longer words or numbers.
FOUND = rf"{MAIL}|\b{KEY}\b|\b{SECRET}|\b{ACCOUNT}\b|(?<![\w.+-])(?:{ADDRESS}|{DATE}|{PHONE}|{CARD}|{IDENTITY})(?![\w-]|\.\d)"
#: A text without these can hold none of the above, whatever its length.
_HINT = r"@|\d[\d). -]{5}|[A-Z]{2}\d\d ?[A-Z0-9]{4}|AKIA|ASIA|[=:]\s?[\"']?[A-Za-z0-9_+/-]{8}"

_DAYS = 73_049  # 1900-01-01 to 2099-12-31, which is 229 * 319
_SIDES = (229, 319)


def _number(*parts: Column) -> Column:
    """A keyed pseudo-random number below 2**60."""
    digest = F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _shifted(half: Column, other: Column, key: Column, step: Column, sign: int) -> Column:
    """Each digit and letter of ``half`` moved on within its own alphabet, by
    amounts that follow from the other half."""

    def moved(c: Column, i: Column) -> Column:
        amount = sign * _number(key, step, other, i)
        code = F.ascii(c)
        move = lambda first, size: F.char((F.lit(first) + F.pmod(code - first + amount, F.lit(size))).cast("long"))
        return F.when(c.rlike("^[0-9]$"), move(48, 10)).when(c.rlike("^[a-z]$"), move(97, 26)).when(c.rlike("^[A-Z]$"), move(65, 26)).otherwise(c)

    return F.array_join(F.transform(F.split(half, ""), moved), "")


def _network(left: Column, right: Column, key: Column, step, back: bool) -> Column:
    """The Feistel rounds over a pair; ``step(a, b, round, sign)`` changes a by b."""
    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))

    def one(pair: Column, r: Column) -> Column:
        if back:
            return F.struct(step(pair["b"], pair["a"], r, -1).alias("a"), pair["a"].alias("b"))
        return F.struct(pair["b"].alias("a"), step(pair["a"], pair["b"], r, 1).alias("b"))

    return F.aggregate(rounds, F.struct(left.alias("a"), right.alias("b")), one)


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _written_as(value: Column, bare: Column) -> Column:
    """``bare`` with the spaces and signs that ``value`` has between its letters
    and digits."""
    runs = F.regexp_extract_all(value, F.lit("([0-9A-Za-z]+)"), F.lit(1))
    signs = F.split(value, "[0-9A-Za-z]+", -1)
    each = F.zip_with(runs, F.slice(signs, F.lit(2), F.size(signs)), lambda run, after: F.struct(F.length(run).alias("n"), after.alias("after")))

    def add(done: Column, x: Column) -> Column:
        text = F.concat(done["text"], F.left(done["rest"], x["n"]), x["after"])
        return F.struct(text.alias("text"), F.substring(done["rest"], x["n"] + 1, F.length(done["rest"])).alias("rest"))

    return F.aggregate(each, F.struct(F.element_at(signs, 1).alias("text"), bare.alias("rest")), add)["text"]


def _mixed(bare: Column, key: Column, back: bool) -> Column:
    half = F.ceil(F.length(bare) / 2).cast("int")
    left, right = F.substring(bare, F.lit(1), half), F.substring(bare, half + 1, F.length(bare))
    pair = _network(left, right, key, lambda a, b, r, sign: _shifted(a, b, key, r, sign), back)
    return F.concat(pair["a"], pair["b"])


def permuted(value: Column, key: Column, back: bool = False) -> Column:
    """``value`` with its ASCII digits and letters permuted, all else in place."""
    return _written_as(value, _mixed(_bare(value), key, back))


def _phone(value: Column, key: Column, back: bool) -> Column:
    """Another phone number: its last ten digits permuted. What stands before
    them is a country code, which not everyone writes."""
    digits = _bare(value)
    before = F.greatest(F.length(digits) - 10, F.lit(0))
    return _written_as(value, F.concat(F.left(digits, before), _mixed(F.substring(digits, before + 1, F.lit(10)), key, back)))


def _date(value: Column, key: Column, back: bool) -> Column:
    """Another day from 1900 to 2099, by a network over day number = 319 * a + b."""
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), first)
    small, large = _SIDES

    def step(a: Column, b: Column, r: Column, sign: int) -> Column:
        # The halves swap each round, so their sizes take turns.
        odd = r % 2 == 1
        return F.pmod(a + sign * _number(key, F.lit("day"), r, b), F.when(odd, F.lit(small)).otherwise(F.lit(large))).cast("long")

    pair = _network(F.floor(day / large).cast("long"), (day % large).cast("long"), key, step, back)
    return F.date_add(first, (pair["a"] * large + pair["b"]).cast("int")).cast("string")


def _ip(value: Column, key: Column, back: bool) -> Column:
    """Another IPv4 address, by a network over its two 16-bit halves."""
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    step = lambda a, b, r, sign: a.bitwiseXOR(_number(key, F.lit("ip"), r, b) % 65536)
    pair = _network(part(1) * 256 + part(2), part(3) * 256 + part(4), key, step, back)
    return F.concat_ws(".", *[(pair[h] / 256).cast("long") if top else pair[h] % 256 for h in "ab" for top in (True, False)])


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x)


def _card(value: Column, key: Column, back: bool) -> Column:
    """Another card number: all but the last digit permuted, then its check digit."""
    digits = _bare(value)
    body = _mixed(F.left(digits, F.length(digits) - 1), key, back)
    rest = _check_sum(F.concat(body, F.lit("0"))) % 10
    return _written_as(value, F.concat(body, ((10 - rest) % 10).cast("string")))


def _account_check(country: Column, number: Column) -> Column:
    """The two check digits of an IBAN: 98 less the remainder by 97, where the
    country and two zeros stand last and letters count from 10 on."""
    values = F.transform(F.split(F.concat(number, country, F.lit("00")), ""), lambda c: F.conv(c, 36, 10).cast("long"))
    rest = F.aggregate(values, F.lit(0).cast("long"), lambda a, x: (a * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _account(value: Column, key: Column, back: bool) -> Column:
    """Another IBAN of the same country; as it is if its check digits are wrong."""
    bare = _bare(value)
    country, check, number = F.left(bare, F.lit(2)), F.substring(bare, 3, 2), F.substring(bare, F.lit(5), F.length(bare))
    other = _mixed(number, key, back)
    changed = _written_as(value, F.concat(country, _account_check(country, other), other))
    return F.when(check == _account_check(country, number), changed).otherwise(value)


def pseudonym(value: Column, key: Column, back: bool = False) -> Column:
    """The pseudonym of one value found by ``FOUND``; as it is if not valid."""
    is_all = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    name = F.regexp_extract(value, r"^[^@]+", 0)
    label = F.regexp_extract(value, r"""^\w+?[_-]?\w*\s?[=:]\s?["']?""", 0)
    octets = F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256)
    return (
        F.when(value.contains("@"), F.concat(permuted(name, key, back), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(is_all(KEY), F.concat(F.left(value, F.lit(4)), permuted(F.substring(value, 5, 16), key, back)))
        .when(value.rlike("[=:]"), F.concat(label, permuted(F.substring(value, F.length(label) + 1, F.length(value)), key, back)))
        .when(is_all(ADDRESS), F.when(octets, _ip(value, key, back)).otherwise(value))
        .when(is_all(DATE), F.coalesce(_date(value, key, back), value))
        .when(is_all(PHONE), _phone(value, key, back))
        .when(is_all(ACCOUNT), _account(value, key, back))
        .when(is_all(IDENTITY), permuted(value, key, back))
        .when(_check_sum(digits) % 10 == 0, _card(value, key, back))
        .otherwise(value)
    )


def pseudonymize(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all columns stay.

    Found numbers must be valid: cards and accounts by their check digits,
    addresses by their octets, dates by the calendar. Others are left alone, as are null
    and empty texts. ``back=True`` with the same ``key`` restores the texts.
    """
    secret = F.lit(key)
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))
    between = F.split(text, FOUND, -1)
    # The pieces between findings and the pseudonyms take turns.
    woven = F.zip_with(between, F.transform(found, lambda v: pseudonym(v, secret, back)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return docs.withColumn("text", F.when(text.rlike(_HINT), F.array_join(woven, "")).otherwise(text))
