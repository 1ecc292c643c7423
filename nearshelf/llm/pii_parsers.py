"""Parsers that expand an anchor match into the surrounding PII span.

Each parser takes ASCII-lowercased text, the anchor's start and end offsets, and ``floor``, the lowest offset at which
the span may start. It returns ``(span_start, span_end, is_valid)``, or None if there is no match. Character runs are
scanned once, without backtracking.
"""

import ipaddress
import re
import string

Parsed = tuple[int, int, bool] | None

_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_HEX_ADDRESS_CHARS = frozenset(string.digits + "abcdef:")

_NUMBER = re.compile(r"[0-9]*+")
_LABEL = re.compile(r"[a-z0-9-]*+")
_UNICODE_LABEL = re.compile(r"[\w-]*+")
_GROUPED_DIGITS = re.compile(r"(?:[ -]?[0-9])*+")
_PHONE_BODY = re.compile(r"[ ().0-9-]*+")
_URL_BODY = re.compile(r"[^\s<>\"`]*+")
_HANDLE = re.compile(r"\w*+")
_HEX_GROUPS = re.compile(r"[0-9a-f:]*+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_KEYWORD_SEPARATOR = re.compile(r"(?: (?:number|no\.?|id))?[ :=#]{1,4}+")
_ASSIGNMENT = re.compile(r"[\"']? {0,4}+[:=] {0,4}+[\"']?")
_SECRET = re.compile(r"[^\s\"',;<>]*+")
_IBAN_GROUPS = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}+")
_HOUSE_AND_STREET = re.compile(r"(?<![\w.,-])[0-9]{1,5}[a-z]?((?: [^\W\d]+\.?){1,3})\Z")

# Standard formats for payment cards, North American phone numbers and US Social Security numbers.
_CARD_FORMAT = re.compile(
    r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?!\w)"
)
_PHONE_FORMAT = re.compile(
    r"(?<![\w+-])(?<!\+[0-9] )(?<!\+[0-9]{2} )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}(?!-?\w)"
)
_SSN_FORMAT = re.compile(
    r"(?<![\w+-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?\w)"
)

# Characters to search on each side of a hyphen for the phone and SSN formats.
_FORMAT_WINDOW = 12

# Well-known access key prefixes, mapped to the pattern for the rest of the key.
KEY_FORMATS = {
    "akia": re.compile(r"[a-z0-9]{16}(?![a-z0-9])"),
    "aiza": re.compile(r"[a-z0-9_-]{35}(?![a-z0-9_-])"),
    "ghp_": re.compile(r"[a-z0-9]{36}(?![a-z0-9])"),
    "sk_live_": re.compile(r"[a-z0-9]{24,}+"),
    "xoxb-": re.compile(r"[a-z0-9-]{20,}+"),
}

# Stop words that rule out false address matches such as "3 cars in the street".
_FUNCTION_WORDS = frozenset(
    "a an the of in on to by at from down up across per this that one".split()
)

# Characters to search before a street suffix for the house number.
_ADDRESS_WINDOW = 64


def _scan_backward(text: str, pos: int, floor: int, predicate) -> int:
    while pos > floor and predicate(text[pos - 1]):
        pos -= 1
    return pos


def _parse_dotted_parts(
    text: str, pos: int, part_pattern: re.Pattern, most: int | None = None
) -> tuple[list[str], int]:
    """Return up to ``most`` non-empty, dot-separated parts starting at ``pos``, and the end offset of the last one."""
    parts, end = [], pos
    while len(parts) != most and (part := part_pattern.match(text, pos).group()):
        parts.append(part)
        end = pos + len(part)
        if not text.startswith(".", end):
            break
        pos = end + 1
    return parts, end


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _starts_word(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _find_value_start(
    text: str, start: int, end: int, separator: re.Pattern
) -> int | None:
    """Return the start offset of the value that follows a keyword and separator, or None."""
    match = _starts_word(text, start) and separator.match(text, end)
    return match.end() if match else None


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _match_format(pattern: re.Pattern, text: str, pos: int, floor: int) -> Parsed:
    """Find ``pattern`` near the anchor, then re-match it because the search cannot look past the end of its window."""
    candidate = pattern.search(
        text, max(floor, pos - _FORMAT_WINDOW), pos + _FORMAT_WINDOW
    )
    match = candidate and pattern.match(text, candidate.start())
    return (*match.span(), True) if match else None


def email(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an email address with an ASCII local part and at least two domain labels."""
    span_start = _scan_backward(text, start, floor, _LOCAL_PART_CHARS.__contains__)
    labels, span_end = _parse_dotted_parts(text, end, _LABEL)
    return (
        (span_start, span_end, True) if span_start < start and len(labels) > 1 else None
    )


def ip(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an IPv4 address; valid if no octet exceeds 255."""
    span_start = _scan_backward(text, start, floor, _DIGITS.__contains__)
    octets, span_end = _parse_dotted_parts(text, span_start, _NUMBER, most=4)
    return (
        (
            span_start,
            span_end,
            all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
        )
        if len(octets) == 4
        else None
    )


def card(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a card number, allowing single spaces or hyphens; valid with 14 to 19 digits that pass the Luhn check."""
    span_end = _GROUPED_DIGITS.match(text, end).end()
    digits = _digits(text[start:span_end]) if 14 <= span_end - start <= 37 else []
    return start, span_end, 14 <= len(digits) <= 19 and _passes_luhn(digits)


def adjoined_card(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a standard-format card next to other digits (e.g. an expiry date), which ``card`` reads as one number."""
    match = _starts_word(text, start) and _CARD_FORMAT.match(text, start)
    if not match or not _passes_luhn(_digits(match[0])):
        return None
    contexts = (
        text[max(start - 2, 0) : start][::-1],
        text[match.end() : match.end() + 2],
    )
    return (
        start,
        match.end(),
        any(_GROUPED_DIGITS.match(context).end() for context in contexts),
    )


def phone(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an international phone number from the plus sign to the last digit; valid with 10 to 15 digits."""
    number = text[start:end] + _PHONE_BODY.match(text, end).group().rstrip(" ().-")
    return start, start + len(number), 10 <= len(_digits(number)) <= 15


def local_phone(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a phone number after a keyword; valid with 7 to 15 digits."""
    if (span_start := _find_value_start(text, start, end, _KEYWORD_SEPARATOR)) is None:
        return None
    number = _PHONE_BODY.match(text, span_start).group().rstrip(" ().-")
    return span_start, span_start + len(number), 7 <= len(_digits(number)) <= 15


def national_phone(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a North American phone number without a country code, identified by its format."""
    return _match_format(_PHONE_FORMAT, text, start, floor)


def social_security(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a US Social Security number (NNN-NN-NNNN), excluding ranges that are never issued."""
    return _match_format(_SSN_FORMAT, text, start, floor)


def international_email(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an email address with non-ASCII characters, which ``email`` matches partially at best."""
    span_start = _scan_backward(
        text, start, floor, lambda char: char.isalnum() or char in _LOCAL_PART_CHARS
    )
    labels, span_end = _parse_dotted_parts(text, end, _UNICODE_LABEL)
    return (
        (span_start, span_end, not text[span_start:span_end].isascii())
        if 0 < start - span_start <= 64 and len(labels) > 1
        else None
    )


def spelled_email(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an obfuscated email address such as ``name [at] host [dot] org``."""
    local_part_end = start - text.endswith(" ", floor, start)
    span_start = _scan_backward(
        text, local_part_end, floor, _LOCAL_PART_CHARS.__contains__
    )
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (span_start, domain.end(), True)
        if domain and span_start < local_part_end
        else None
    )


def handle(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an @handle of 3 to 30 characters that starts with a letter."""
    if start and not text[start - 1].isspace():
        return None
    parts, span_end = _parse_dotted_parts(text, end, _HANDLE)
    is_username = len(parts) == 1 and 3 <= len(parts[0]) <= 30 and parts[0][0].isalpha()
    return start, span_end, is_username and not text.startswith(("(", "@"), span_end)


def url(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a URL without trailing punctuation; valid if it has credentials, a profile path or a user parameter."""
    body = _URL_BODY.match(text, end).group().rstrip(".,;:!?')]}")
    authority, _, path = body.partition("/")
    query_params = {
        pair.partition("=")[0] for pair in body.partition("?")[2].split("&")
    }
    is_personal = path.startswith(
        ("~", "@", "u/", "user/", "users/", "profile/", "people/", "in/")
    )
    is_personal |= not query_params.isdisjoint(
        {"user", "username", "user_id", "uid", "email", "session"}
    )
    return start, end + len(body), bool(authority) and ("@" in authority or is_personal)


def ipv6(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an IPv6 address with at least three hexadecimal groups."""
    span_start = _scan_backward(text, start, floor, _HEX_ADDRESS_CHARS.__contains__)
    span_end = _HEX_GROUPS.match(text, end).end()
    has_word_boundaries = (
        _starts_word(text, span_start) and not text[span_end : span_end + 1].isalnum()
    )
    if (
        not has_word_boundaries
        or len(text[span_start:span_end].replace(":", " ").split()) < 3
    ):
        return span_start, span_end, False
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_start, span_end, False
    return span_start, span_end, True


def street_address(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a house number and a street name of up to three words before a street suffix."""
    match = _HOUSE_AND_STREET.search(text, max(floor, start - _ADDRESS_WINDOW), start)
    if not match or text[end : end + 1].isalnum():
        return None
    return match.start(), end, _FUNCTION_WORDS.isdisjoint(match[1].split())


def iban(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an IBAN at a country code or after a keyword: the longest run of whole groups passing the mod-97 check."""
    span_start = (
        start
        if text[end - 1] in _DIGITS
        else _find_value_start(text, start, end, _KEYWORD_SEPARATOR)
    )
    if (
        span_start is None
        or not _starts_word(text, span_start)
        or not (match := _IBAN_GROUPS.match(text, span_start))
    ):
        return None
    for span_end in range(match.end(), span_start, -1):
        code = text[span_start:span_end].replace(" ", "")
        ends_group = (
            text[span_end - 1] != " " and not text[span_end : span_end + 1].isalnum()
        )
        if (
            ends_group
            and len(code) >= 15
            and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
        ):
            return span_start, span_end, True
    return None


def account(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an account identifier after a keyword; valid with 6 to 20 digits."""
    if (span_start := _find_value_start(text, start, end, _KEYWORD_SEPARATOR)) is None:
        return None
    span_end = _GROUPED_DIGITS.match(text, _LABEL.match(text, span_start).end()).end()
    return (
        span_start,
        span_end,
        bool(_digits(text[span_start:span_end].partition(" ")[0]))
        and 6 <= len(_digits(text[span_start:span_end])) <= 20,
    )


def access_key(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse an access key with a prefix and format listed in ``KEY_FORMATS``."""
    match = _starts_word(text, start) and KEY_FORMATS[text[start:end]].match(text, end)
    return (start, match.end(), True) if match else None


def secret(text: str, start: int, end: int, floor: int) -> Parsed:
    """Parse a secret assigned to a keyword; valid if it has at least six characters and is not purely alphabetic."""
    if (span_start := _find_value_start(text, start, end, _ASSIGNMENT)) is None:
        return None
    value = _SECRET.match(text, span_start).group().rstrip(".")
    return span_start, span_start + len(value), len(value) >= 6 and not value.isalpha()
