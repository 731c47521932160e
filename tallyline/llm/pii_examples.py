"""Synthetic labelled PII examples for an unannotated corpus, built by inserting fake values into its passages.

Templates use these placeholders, and all other characters are literal: D a digit, N a digit from 2 to 9,
O an octet (0-255), B an out-of-range octet (256-999), H a hex group, X a hex byte, Y a year, M a number from 01
to 12, W a name, C a Luhn check digit, P a cue word for personal data and I a cue word for non-personal data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, regexp_replace, row_number, xxhash64

from tallyline.llm.arrays import let, quoted
from tallyline.llm.corpus import text_or_empty
from tallyline.llm.pii_candidates import IMPERSONAL_CUES, PERSONAL_CUES, luhn_sum

NUM_EXAMPLES = 8_000
NUM_PASSAGES = 500

_PASSAGE_CHARACTERS = 120
_NAMES = (
    "ana",
    "bo",
    "carlos",
    "dana",
    "example",
    "info",
    "jürgen",
    "li",
    "mail",
    "post",
    "renée",
    "smith",
)
_OPTIONAL_PERSONAL_PREFIXES = ("", "", "P ", "P: ")
_PERSONAL_PREFIXES = ("P ", "P: ", "P no. ")
_OPTIONAL_IMPERSONAL_PREFIXES = ("", "", "I ")
_IMPERSONAL_PREFIXES = ("I ", "I: ", "I no. ")

# Each entry is (PII kind or None for hard negatives, prefix templates, value templates).
_TEMPLATES = [
    (
        "email",
        _OPTIONAL_PERSONAL_PREFIXES,
        ["W@W.com", "W.W@W.org", "W.DD@WD.W.com", "W_W+W@W-W.co.uk", "WDDDD@W.de"],
    ),
    (
        "email",
        _OPTIONAL_PERSONAL_PREFIXES,
        ["W [at] W [dot] com", "W.W(at)W.org", "W{at}W{dot}fr", "W at W dot com"],
    ),
    (
        "ip",
        _OPTIONAL_PERSONAL_PREFIXES,
        [
            "O.O.O.O",
            "10.O.O.O",
            "192.168.D.O",
            "2001:H:H:H:H:H:H:H",
            "2001:H::H",
            "fe80::H:H:H:H",
        ],
    ),
    (
        "card",
        _OPTIONAL_PERSONAL_PREFIXES,
        [
            "DDDDDDDDDDDDDDDC",
            "4DDDDDDDDDDDDDDC",
            "37DDDDDDDDDDDDC",
            "37DD DDDDDD DDDDC",
        ],
    ),
    (
        "card",
        _OPTIONAL_PERSONAL_PREFIXES,
        ["DDDD DDDD DDDD DDDC", "DDDD-DDDD-DDDD-DDDC", "DDDD.DDDD.DDDD.DDDC"],
    ),
    ("card", _PERSONAL_PREFIXES, ["4DDD DDDD DDDD DDDD", "5DDDDDDDDDDDDDDD"]),
    (
        "phone",
        _OPTIONAL_PERSONAL_PREFIXES,
        [
            "+1 (DDD) DDD-DDDD",
            "+1-NDD-DDD-DDDD",
            "+ND DD DDDD DDDD",
            "+ND D DD DD DD DD",
            "+NDDDDDDDDDD",
        ],
    ),
    (
        "phone",
        _OPTIONAL_PERSONAL_PREFIXES,
        [
            "+ND (0) DDD DDDDDD",
            "(NDD) DDD-DDDD",
            "NDD-DDD-DDDD",
            "NDD.DDD.DDDD",
            "0N DD DD DD DD",
        ],
    ),
    (
        "phone",
        _PERSONAL_PREFIXES,
        ["NDDDDDDDDD", "NDD DDD DDDD", "0ND DDDDDDDD", "0NDD/DDDDDD", "0ND DDDD DDDD"],
    ),
    (
        None,
        _OPTIONAL_IMPERSONAL_PREFIXES,
        ["W@2x.png", "W@W.svg", "W@D.DD.D", "W at W.com", "W at W.W"],
    ),
    (
        None,
        _OPTIONAL_IMPERSONAL_PREFIXES,
        [
            "O.B.O.O",
            "O.O.O.NDD.D",
            "1.3.6.1.D.O",
            "M:M:M",
            "Y-M-M M:M:M",
            "X:X:X:X:X:X",
            "D::D",
        ],
    ),
    (
        None,
        _OPTIONAL_IMPERSONAL_PREFIXES,
        [
            "DDDDDDDDDDDDDDDD",
            "NDDDDDDDDDDD",
            "978DDDDDDDDDD",
            "17DDDDDDDDDDD",
            "DDDDDDDDDDDDDDDDDD",
        ],
    ),
    (
        None,
        _OPTIONAL_IMPERSONAL_PREFIXES,
        [
            "Y Y Y Y",
            "DDDD-DDDD-DDDD-DDDD",
            "0000000000000000",
            "0000 0000 0000 0000",
            "D.DDDDDDDDDDDDDDD",
        ],
    ),
    (
        None,
        _OPTIONAL_IMPERSONAL_PREFIXES,
        [
            "HaDDDDDDDDDDDDDDbH",
            "HfDDDDDDDDDDDDDDDCe",
            "HHcDDDDDDDDDDdH",
            "HH-H-H-H-DDDDDDDDDDDD",
        ],
    ),
    (
        None,
        _OPTIONAL_IMPERSONAL_PREFIXES,
        [
            "NDDDDDDDDD",
            "1DDDDDDDDD",
            "O DDD DDD DDDD",
            "0N.M.Y",
            "0N/M/Y",
            "Y-0N-M",
            "0N-M",
            "0DDDD-DDDD",
        ],
    ),
    (
        None,
        _OPTIONAL_IMPERSONAL_PREFIXES,
        [
            "+O",
            "+O.DD",
            "+N DDD",
            "+DD.DDDDDD",
            "+0N00",
            "$N 0DD DDD",
            "W/NDD-DDD-DDDD/W",
        ],
    ),
    (
        None,
        _IMPERSONAL_PREFIXES,
        ["NDD-DDD-DDDD", "D.D.D.O", "0ND DDDDDDDD", "DDDDDDDDDDDDDDDC"],
    ),
]


def _random_choice_sql(choices: tuple[str, ...], hash_sql: str) -> str:
    return f"array({', '.join(map(quoted, choices))})[cast(pmod({hash_sql}, {len(choices)}) AS int)]"


def _fill_template(template: str, seed: str) -> str:
    substitutions = {
        "D": "pmod(dice, 10)",
        "N": "2 + pmod(dice, 8)",
        "O": "pmod(dice, 256)",
        "B": "256 + pmod(dice, 744)",
        "H": "lower(hex(pmod(dice, 65536)))",
        "X": "lower(lpad(hex(pmod(dice, 256)), 2, '0'))",
        "Y": "1950 + pmod(dice, 80)",
        "M": "lpad(string(1 + pmod(dice, 12)), 2, '0')",
        "W": _random_choice_sql(_NAMES, "dice"),
        "P": _random_choice_sql(PERSONAL_CUES, "dice"),
        "I": _random_choice_sql(IMPERSONAL_CUES, "dice"),
    }
    cases = " ".join(
        f"WHEN '{placeholder}' THEN string({value_sql})"
        for placeholder, value_sql in substitutions.items()
    )
    char_sql = let(f"CASE sign {cases} ELSE sign END", dice=f"xxhash64({seed}, at)")
    luhn_payload = (
        "concat(translate(regexp_extract(draft, '([0-9 .-]*)C'), ' .-', ''), '0')"
    )
    filled_sql = (
        f"array_join(transform(split({template}, ''), (sign, at) -> {char_sql}), '')"
    )
    return let(
        f"replace(draft, 'C', string(pmod(-{luhn_sum(luhn_payload)}, 10)))",
        draft=filled_sql,
    )


def _generate_slot_value(slot: int) -> str:
    """Build SQL for a struct of `kind`, `lead` (prefix) and `value` for one of the two slots in example `id`."""
    options = [
        f"struct({quoted(kind) if kind else 'string(NULL)'} AS kind, array{prefixes} AS leads, {quoted(template)} AS value)"
        for kind, prefixes, templates in _TEMPLATES
        for template in templates
    ]
    prefix_sql = f"chosen.leads[cast(pmod(xxhash64(id, {slot}, 'lead'), size(chosen.leads)) AS int)]"
    return let(
        "struct(chosen.kind AS kind, parts[0] AS lead, parts[1] AS value)",
        chosen=f"array({', '.join(options)})[cast(pmod(xxhash64(id, {slot}), {len(options)}) AS int)]",
        parts=f"transform(array({prefix_sql}, chosen.value), template -> {_fill_template('template', f'id, {slot}, template')})",
    )


def _sample_passages(docs: DataFrame, count: int) -> DataFrame:
    """Sample up to `count` texts by hash and return their middle passages, numbered, with digits and `@` removed."""
    passage_sql = f"substring(text, greatest(1, (length(text) - {_PASSAGE_CHARACTERS}) DIV 2), {_PASSAGE_CHARACTERS})"
    sampled = (
        docs.select(text_or_empty())
        .selectExpr(f"{passage_sql} AS passage")
        .orderBy(xxhash64("passage"))
        .limit(count)
    )
    passage_index = row_number().over(Window.orderBy("passage")) - 1
    return sampled.select(
        passage_index.alias("number"),
        regexp_replace("passage", "[0-9@]", "").alias("passage"),
    )


def generate_synthetic_examples(
    docs: DataFrame, examples: int = NUM_EXAMPLES, passages: int = NUM_PASSAGES
) -> DataFrame:
    """Generate `examples` rows, each a `text` with two fake values (sometimes adjacent) and its ground-truth `spans`.

    Context is sampled from at most `passages` documents. If the corpus has fewer, some examples have no context.
    """
    half_length = _PASSAGE_CHARACTERS // 2
    slots = docs.sparkSession.range(examples).selectExpr(
        "id",
        f"id % {passages} AS number",
        f"{_generate_slot_value(1)} AS one",
        f"{_generate_slot_value(2)} AS two",
    )
    with_passages = slots.join(
        broadcast(_sample_passages(docs, passages)), "number", "left"
    ).fillna("", ["passage"])
    separator_sql = _random_choice_sql(
        (" ", " ", ", ", ". ", "\n", "; "), "xxhash64(id, 'joint')"
    )
    context_sql = (
        f"if(pmod(xxhash64(id), 4) = 0, '', concat(right(passage, {half_length}), ' '))"
    )
    text_parts = with_passages.selectExpr(
        "one",
        "two",
        f"concat(left(passage, {half_length}), ' ', one.lead, one.value) AS head",
        f"concat({separator_sql}, {context_sql}, two.lead, two.value) AS tail",
        f"{_random_choice_sql(('', '.', ', and', ' and', ')', '!'), 'xxhash64(id, 0)')} AS ending",
    )
    spans_sql = ", ".join(
        f"struct({slot}.kind AS kind, {end} - length({slot}.value) AS start, {end} AS end)"
        for slot, end in (
            ("one", "length(head)"),
            ("two", "length(head) + length(tail)"),
        )
    )
    pii_spans_sql = f"filter(array({spans_sql}), span -> span.kind IS NOT NULL)"
    return text_parts.selectExpr(
        "concat(head, tail, ending) AS text", f"{pii_spans_sql} AS spans"
    )
