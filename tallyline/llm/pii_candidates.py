"""PII candidate detection: strict base rules, high-recall candidate generators and candidate features.

All logic is expressed as SQL over a single text. Patterns are possessive and only match from the start of a
character run, so they take linear time and avoid stack overflows on texts of any length.
"""

from typing import NamedTuple

from tallyline.llm.arrays import let, quoted, prefix_scan

KINDS = ("email", "ip", "card", "phone")
PERSONAL_CUES = (
    "call",
    "card",
    "carte",
    "cell",
    "contact",
    "email",
    "fax",
    "karte",
    "mail",
    "mobile",
    "móvil",
    "phone",
    "tarjeta",
    "tel",
    "telefon",
    "teléfono",
    "tél",
    "visa",
)
IMPERSONAL_CUES = (
    "build",
    "commande",
    "factura",
    "invoice",
    "isbn",
    "order",
    "pedido",
    "rechnung",
    "ref",
    "release",
    "section",
    "serial",
    "sku",
    "ticket",
    "timestamp",
    "total",
    "version",
)

_CHARACTERS_BEFORE = 32
_CHARACTERS_AFTER = 2


class PatternDetector(NamedTuple):
    """A regex for one PII kind, with a cheap prefilter on `body` (`needs`) and a validator for each `hit` (`check`).

    The prefilter must be true whenever the pattern matches.
    """

    kind: str
    pattern: str
    needs: str = "has_digit"
    check: str = "true"


def luhn_sum(digits: str) -> str:
    """Build SQL for the Luhn checksum of a non-empty digit string. Valid card numbers give a multiple of 10."""
    doubled = "if(place % 2 = 1, translate(digit, '0123456789', '0246813579'), digit)"
    addends = f"transform(split(reverse({digits}), ''), (digit, place) -> cast({doubled} AS int))"
    return f"aggregate({addends}, 0, (total, addend) -> total + addend)"


def _hit_matches(field: str, pattern: str) -> str:
    return f"hit.{field} RLIKE {quoted(pattern)}"


def _follows_cue(cues: tuple[str, ...]) -> str:
    return _hit_matches(
        "before", rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})\D{{0,14}}$"
    )


_DIGITS = "regexp_replace(hit.value, '[^0-9]+', '')"
_IS_CARD = (
    f"if(length({_DIGITS}) BETWEEN 12 AND 19, {luhn_sum(_DIGITS)} % 10 = 0, false)"
)
_IS_IPV4 = _hit_matches(
    "value", r"^(?:(?=\d)0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?(?:\.|$)){4}$"
)
_HAS_AT = "contains(body, '@')"
_HAS_COLON = "has_digit AND contains(body, ':')"

BASE_RULES = [
    PatternDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _HAS_AT,
    ),
    PatternDetector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", check=_IS_IPV4),
    PatternDetector("card", r"[0-9](?:[ -]?[0-9])++", check=_IS_CARD),
    PatternDetector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", check=f"length({_DIGITS}) BETWEEN 9 AND 15"
    ),
]

_EMAIL_LOCAL_PART = r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++"
_DOMAIN_LABEL = r"[\p{L}\d-]++"
_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at )"
_OBFUSCATED_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_HAS_OBFUSCATION = " OR ".join(
    f"contains(body, '{marker}')" for marker in ("at]", "at)", "at}", " dot ")
)

CANDIDATE_GENERATORS = [
    PatternDetector(
        "email",
        _EMAIL_LOCAL_PART + rf"@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        _HAS_AT,
    ),
    PatternDetector(
        "email",
        _EMAIL_LOCAL_PART
        + f"{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
        _HAS_OBFUSCATION,
    ),
    PatternDetector("ip", r"\d(?<!\d\d)\d{0,2}(?:\.\d{1,3}){3}(?!\.?\d)"),
    PatternDetector(
        "ip",
        r"(?<![\w:])\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}(?<=\w)(?![\w:])",
        _HAS_COLON,
    ),
    PatternDetector("card", r"\d(?<!\d\d)\d{11,18}(?!\d)"),
    PatternDetector(
        "card", r"\d(?<!\d\d)\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)"
    ),
    PatternDetector(
        "phone", r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{1,12}+){1,5}+"
    ),
    PatternDetector(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\d)",
    ),
    PatternDetector("phone", r"0(?<!\d\d)\d{1,4}+(?:[ ./-]\d{2,8}+){1,4}+(?!\d)"),
]

FEATURES = {
    "kind": "hit.kind",
    "length": "length(hit.value)",
    "digits": "length(digits)",
    "digit_groups": "size(groups)",
    "first_group": "get(groups, 0)",
    "last_group": "try_element_at(groups, -1)",
    "longest_group": "array_max(groups)",
    "shortest_group": "array_min(groups)",
    "repetitive": _hit_matches("value", r"^\D*+(\d)(?:\D*+\1)++\D*+$"),
    "passes_luhn": _IS_CARD,
    "valid_octets": _IS_IPV4,
    "dated": _hit_matches("value", r"^\d\d[./-]\d\d[./-](?:19|20)\d\d"),
    "plus_sign": "startswith(hit.value, '+')",
    "leading_zero": "startswith(hit.value, '0')",
    "brackets": _hit_matches("value", r"[(\[{]"),
    "dots": "regexp_count(hit.value, '[.]')",
    "dashes": "regexp_count(hit.value, '-')",
    "spaces": "regexp_count(hit.value, ' ')",
    "colons": "regexp_count(hit.value, ':')",
    "double_colon": "contains(hit.value, '::')",
    "spelt_dot": _hit_matches("value", r"\Wdot\W"),
    "ends_in_letters": _hit_matches("value", r"\p{L}{2}$"),
    "file_ending": _hit_matches("value", r"(?i)\.(?:css|gif|jpe?g|js|png|svg|webp)$"),
    "joined_before": _hit_matches("before", r"[\p{L}\d]$|\d[.,/:-]$|\p{L}[/_-]$"),
    "joined_after": _hit_matches("after", r"^(?:[\p{L}\d]|[.,/:-]\d|[/_-]\p{L})"),
    "currency": _hit_matches("before", "[$€£] ?$"),
    "personal_cue": _follows_cue(PERSONAL_CUES),
    "impersonal_cue": _follows_cue(IMPERSONAL_CUES),
}


def _build_hits_sql(finder: PatternDetector) -> str:
    """Build SQL for leftmost non-overlapping matches in `body`, splitting on the pattern to get offsets and context."""
    pattern = quoted(finder.pattern)
    hit_struct = f"""struct(ends[i] - length(value) AS start, {KINDS.index(finder.kind)} AS kind, ends[i] AS end,
        value AS value, right(gaps[i], {_CHARACTERS_BEFORE}) AS before,
        left(gaps[i + 1], {_CHARACTERS_AFTER}) AS after)"""
    valid_hits = let(
        f"filter(transform(found, (value, i) -> {hit_struct}), hit -> {finder.check})",
        gaps=f"split(body, {pattern})",
        ends=prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
        ),
    )
    matches = f"if({finder.needs}, regexp_extract_all(body, {pattern}, 0), array())"
    return let(f"if(size(found) > 0, {valid_hits}, array())", found=matches)


def find_hits(text: str, detectors: list[PatternDetector]) -> str:
    """Build SQL for all detectors' hits, which may overlap: `start`, `kind` index, `end`, `value` and context."""
    hits = ", ".join(map(_build_hits_sql, detectors))
    return let(
        f"concat({hits})", body=f"coalesce({text}, '')", has_digit="body RLIKE '[0-9]'"
    )


def build_features_sql() -> str:
    """Build SQL that computes the `FEATURES` of `hit` as an integer array."""
    values = ", ".join(
        f"coalesce(cast({expression} AS int), 0)" for expression in FEATURES.values()
    )
    group_lengths = (
        "transform(regexp_extract_all(hit.value, '[0-9]+', 0), run -> length(run))"
    )
    return let(f"array({values})", digits=_DIGITS, groups=group_lengths)
