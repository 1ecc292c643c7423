"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass over each text finds all anchors: at-signs, URL schemes, digit pairs and context keywords.
Parsers run only at those anchors, scanning left and right for the span boundaries and validating the match. No
shuffle is required.
"""

import string
from collections import defaultdict
from itertools import product

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nearshelf.llm import pii_parsers as parse
from nearshelf.llm.batches import apply_in_chunks, sanitize_text


def _digit_separator_anchors(*separators: str) -> list[str]:
    return [
        "".join(parts) for parts in product(string.digits, separators, string.digits)
    ]


# Countries whose IBANs are detected without a context keyword.
_IBAN_COUNTRIES = (
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se".split()
)

# Maps each PII kind to its parser and anchors. Spans with the same start offset are sorted in this order.
_RULES = {
    "email": (parse.email, ["@"]),
    "ip": (parse.ip, _digit_separator_anchors(".")),
    "card": (parse.card, _digit_separator_anchors("", " ", "-")),
    "phone": (parse.phone, [f"+{digit}" for digit in string.digits]),
    "international_email": (parse.international_email, ["@"]),
    "spelled_email": (parse.spelled_email, ["[at]", "(at)"]),
    "handle": (parse.handle, ["@"]),
    "url": (
        parse.url,
        [
            f"{scheme}://"
            for scheme in "http https ftp sftp ssh postgresql mysql mongodb redis".split()
        ],
    ),
    "ip_six": (parse.ipv6, [f":{digit}" for digit in string.digits + "abcdef"]),
    "street_address": (
        parse.street_address,
        [" street", " avenue", " road", " lane", " boulevard"],
    ),
    "local_phone": (parse.local_phone, ["tel", "phone", "telephone", "mobile", "fax"]),
    "national_phone": (parse.national_phone, _digit_separator_anchors("-")),
    "social_security": (parse.social_security, _digit_separator_anchors("-")),
    "adjoined_card": (parse.adjoined_card, [str(issuer) for issuer in range(22, 66)]),
    "iban": (
        parse.iban,
        ["iban", *map("".join, product(_IBAN_COUNTRIES, string.digits))],
    ),
    "account": (
        parse.account,
        ["account", "acct", "customer", "passport", "ssn", "konto", "compte", "cuenta"],
    ),
    "access_key": (parse.access_key, list(parse.KEY_FORMATS)),
    "secret": (
        parse.secret,
        [
            "password",
            "passwd",
            "pwd",
            "token",
            "secret",
            "api_key",
            "apikey",
            "access_key",
        ],
    ),
}

KINDS = tuple(_RULES)

# PII kinds detected by format alone, in their standard ASCII form.
BASE_KINDS = KINDS[:4]

_SPAN_LIST_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each PII match, in code points.

    Spans of the same kind never overlap; spans of different kinds may. They are sorted by start, then in ``KINDS``
    order. Null or empty text has no spans. Rows are scanned independently, and an existing ``spans`` is replaced.
    """
    return_type = "array<struct<kind string, start long, end long>>"
    spans = apply_in_chunks(
        docs,
        sanitize_text(),
        lambda texts: pa.array(find_spans(texts), _SPAN_LIST_TYPE),
        return_type,
    )
    return docs.withColumn("spans", spans)


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a tag such as ``<EMAIL>``; overlapping matches use the first one's tag.

    All rows and other columns are preserved. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(_mask, texts.to_pylist(), find_spans(texts)), pa.string())

    return docs.withColumn(
        "text", apply_in_chunks(docs, sanitize_text(), redact_batch, "string")
    )


def find_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans in each text."""
    rules_by_anchor = defaultdict(list)
    for kind, (parser, anchors) in _RULES.items():
        for anchor in anchors:
            rules_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, rules in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rules))
    automaton.make_automaton()
    return [
        _expand_anchors(automaton, text) for text in pc.ascii_lower(texts).to_pylist()
    ]


def _expand_anchors(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    """Expand anchors into validated spans. Text a parser has consumed, valid or not, is not reparsed for that kind."""
    spans, cursors = [], dict.fromkeys(KINDS, 0)
    for last_index, (anchor_length, rules) in automaton.iter(text):
        anchor_start = last_index + 1 - anchor_length
        for kind, parser in rules:
            if anchor_start >= cursors[kind] and (
                parsed := parser(text, anchor_start, last_index + 1, cursors[kind])
            ):
                start, cursors[kind], is_valid = parsed
                if is_valid:
                    spans.append((kind, start, cursors[kind]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
