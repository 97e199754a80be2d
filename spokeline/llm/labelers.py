"""PII kinds, with the patterns that find candidates and the labelers that vote on them.

Patterns target Java's backtracking regex engine. Possessive quantifiers and lookbehinds keep
matching linear and avoid stack overflows on texts that consist of one very long word or number.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.llm.label_model import ABSTAIN, AGAINST, FOR

LABELERS = ("format", "validity", "gazetteer", "left_context", "right_context")

# Lowercase gazetteers: common English, French, German and Spanish names, and other lookup terms.
GIVEN_NAMES = """
    alexander alice ana andrea andreas andrew anna antonio barbara camille carlos carmen catherine
    charles claire daniel david elena elizabeth emily emma francisco françois hans isabel isabelle
    jacques james jane javier jean jennifer jessica john josé joseph juan julia julien jürgen karen
    klaus laura linda louis lucía luis manuel maria maría marie mark martin mary matthew michael
    michel miguel monika nathalie nicolas olivia pablo patricia paul peter petra philippe pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
SURNAMES = """
    anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones laurent lefebvre leroy lópez martin martínez meyer
    miller moore moreau müller pérez rodríguez sánchez schmidt schneider schulz smith taylor
    thompson wagner weber williams wilson"""
PLACE_AND_ORG_WORDS = """
    airport avenue bank center centre church city college company corporation county foundation
    general hospital hotel institute lake licence license museum national park public river road
    saint san school square states street united university"""
STREET_TYPES = """
    allée avenida avenue boulevard calle chemin court drive impasse lane place plaza quai road rue
    street"""
EMAIL_TLDS = "com de edu es eu fr gov info io net org uk"
KEY_PREFIXES = "aiza akia ghp_ glpat- hf_ sk-live sk_live_ xoxb- xoxp-"
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"

# Keywords that precede a non-PII number, and units that follow one.
_NON_PII_KEYWORDS = """
    article build commande doi factura facture invoice isbn issn order patent pedido rechnung
    reference serial sku ticket tracking version"""
_UNITS = "bytes dollars eur euros gb hz items kg km mb ms people rows times units usd"


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?iU)\b{_alternation_pattern(words)}\b"


def _left_context_pattern(words: str, max_gap: int = 3) -> str:
    """Build a regex for one of `words`, then at most `max_gap` more words in the same sentence."""
    return (
        _whole_word_pattern(words)
        + rf"\.?(?:[^\w.!?\n]++\w++){{0,{max_gap}}}[^\w.!?\n]*+\z"
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    return _digit_count_validator(13, 19)(value) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_iban(value: Column) -> Column:
    """Apply the ISO 13616 check: move the first four characters to the end; mod 97 must be 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _distinct_chars_validator(min_distinct: int) -> Callable[[Column], Column]:
    """Build a validator that rejects placeholders with few distinct characters (000-000-0000)."""
    return lambda value: F.size(F.array_distinct(F.split(value, ""))) >= min_distinct


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. All checks except `is_valid` are regular expressions.

    `pattern` finds candidates with high recall in texts that pass the `trigger` prefilter.
    Candidates of an `is_base` kind are accepted if and only if they are valid. For other kinds,
    the labelers vote:

    - by rule: `format` votes for a match of `usual`; `validity` for or against, per `is_valid`;
    - by `gazetteer`: for a `listed` value and against an `excluded` one;
    - by context: for if preceded by `cues` and against if preceded by `counter_cues`; for if
      followed by `sequels` and against if followed by a unit.
    """

    name: str
    trigger: str
    pattern: str
    is_base: bool = False
    usual: str | None = None
    is_valid: Callable[[Column], Column] | None = None
    # Only passing a checksum is positive evidence. Weaker checks are informative only on failure.
    is_checksum: bool = False
    listed: str | None = None
    excluded: str | None = None
    cues: str | None = None
    counter_cues: str = _left_context_pattern(_NON_PII_KEYWORDS, 2)
    sequels: str | None = None

    def votes(self, candidate: Column) -> Column:
        """Return the vote of each of the `LABELERS` on one element of `find_regex_matches`."""
        value, before, after = (
            candidate[field] for field in ("value", "before", "after")
        )

        def regex_vote(
            text: Column, for_pattern: str | None, against_pattern: str | None = None
        ) -> Column:
            rules = [(against_pattern, AGAINST), (for_pattern, FOR)]
            cases = [
                F.when(text.rlike(pattern), vote) for pattern, vote in rules if pattern
            ]
            return F.coalesce(*cases, F.lit(ABSTAIN))

        is_valid = self.is_valid(value) if self.is_valid else F.lit(True)
        return F.array(
            regex_vote(value, self.usual and rf"\A(?:{self.usual})\z"),
            F.when(is_valid, FOR if self.is_checksum else ABSTAIN).otherwise(AGAINST),
            regex_vote(value, self.listed, self.excluded),
            regex_vote(before, self.cues, self.counter_cues),
            regex_vote(
                after, self.sequels, rf"(?i)\A ?{_alternation_pattern(_UNITS)}\b"
            ),
        )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+(?:-\p{Lu}\p{Ll}{1,24}+)?"
_ALONE = r"(?<![\w+./-])"
_NO_MORE = r"(?![\w/-]|\.[0-9])"

# Cheap prefilters that let most texts skip most patterns. Each is evaluated once per text.
TRIGGERS: dict[str, Callable[[Column], Column]] = {
    "at_sign": lambda text: text.contains("@"),
    "plus": lambda text: text.contains("+"),
    "digit": lambda text: text.rlike("[0-9]"),
    "spelled_sign": lambda text: F.exists(
        F.lit(["dot", "at]", "at)", "at}", " @ "]), lambda marker: text.contains(marker)
    ),
    "blank": lambda text: text.contains(" "),
}

PII_KINDS = (
    PiiKind(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    PiiKind(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        True,
        is_valid=_is_ip_address,
    ),
    PiiKind("card", "digit", r"[0-9](?:[ -]?[0-9])++", True, is_valid=_is_card_number),
    PiiKind(
        "phone",
        "plus",
        r"\+[0-9][ ().0-9-]+[0-9]",
        True,
        is_valid=_digit_count_validator(9, 15),
    ),
    PiiKind(
        "spelled_email",
        "spelled_sign",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+(?! at (?![\w-]{{1,63}}+{_OBFUSCATED_DOT})){_OBFUSCATED_AT}"
        rf"[\w-]{{1,63}}+(?:(?:{_OBFUSCATED_DOT}|\.)[\w-]{{1,63}}+){{1,4}}+",
        usual=r".*(?:[\[({]at[\])}]| @ ).*|\S*[._0-9]\S* at .*",
        listed=rf"(?i)\b{_alternation_pattern(EMAIL_TLDS)}\z",
        cues=_left_context_pattern(
            "contact correo courriel e-mail email mail reach write"
        ),
    ),
    PiiKind(
        "local_phone",
        "digit",
        rf"{_ALONE}\(?[0-9](?:(?:\) ?|[ .-])?[0-9]){{6,11}}+(?![ .-]?[0-9]){_NO_MORE}",
        usual=r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        is_valid=_distinct_chars_validator(4),
        # North American area codes, and the mobile prefixes of France, Germany and Britain.
        listed=r"\A(?:\(?[2-9][0-8][0-9](?:\) ?|[ .-])[2-9][0-9]{2}[ .-][0-9]{4}\z|0[67]|01[5-7])",
        cues=_left_context_pattern(
            "call cell fax handy mobile móvil phone tel tél teléfono telefon téléphone"
        ),
        sequels=r"(?i)\A[ ,(]*(?:cell|ext|home|mobile|work)\b",
    ),
    PiiKind(
        "national_id",
        "digit",
        rf"{_ALONE}(?:[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}|[0-9]{{8}}-?[A-Z]){_NO_MORE}",
        usual=r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{8}-?[A-Z]",
        is_valid=lambda value: ~value.rlike(
            r"\A(?:000|666|9[0-9]{2}[ -])|[ -]00[ -]|0000\z"
        ),
        cues=_left_context_pattern("dni nif passport security ssn taxpayer"),
    ),
    PiiKind(
        "iban",
        "digit",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}+(?: ?[0-9]{1,3})?\b",
        is_valid=_is_iban,
        is_checksum=True,
        listed=rf"(?i)\A{_alternation_pattern(IBAN_COUNTRIES)}",
        cues=_left_context_pattern("account compte cuenta iban konto transfer"),
    ),
    PiiKind(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[\w+/-]{0,199}?[0-9])(?=[\w+/-]{0,199}?[A-Za-z])"
        r"[\w+/-]{20,200}+(?![\w+/-])",
        usual=r"[0-9a-f]{32,}|(?:[a-z]{2,5}[_-]){0,2}[A-Za-z0-9+/]{20,}",
        is_valid=_distinct_chars_validator(8),
        listed=rf"(?i)\A{_alternation_pattern(KEY_PREFIXES)}",
        cues=r"(?i)(?:bearer|key|passwd|password|secret|token)(?: is)?\W{1,6}\z",
        counter_cues=_left_context_pattern(
            "checksum commit digest etag hash md5 revision sha sha1 sha256", 2
        ),
    ),
    PiiKind(
        "address",
        "digit",
        rf"{_ALONE}[0-9]{{1,5}},?(?: {_alternation_pattern(STREET_TYPES)}(?: d[eu]s?| la){{0,2}})?"
        rf"(?: {_CAPITALISED_WORD}){{1,4}}+(?!\p{{L}})",
        usual=rf"(?iU)[0-9]+,? (?:.+ {_alternation_pattern(STREET_TYPES)}|{_alternation_pattern(STREET_TYPES)} .+)",
        listed=_whole_word_pattern(STREET_TYPES),
        cues=_left_context_pattern(
            "address adresse dirección habite live lives resides ship vive wohnt"
        ),
        sequels=r"(?i)\A,? (?:apartment|apt|flat|suite|[0-9]{5})\b",
    ),
    PiiKind(
        "name",
        "blank",
        rf"\p{{Lu}}(?<![\p{{L}}-].)\p{{Ll}}{{1,24}}+(?:-{_CAPITALISED_WORD})?(?: \p{{Lu}}\.)?"
        rf" {_CAPITALISED_WORD}(?![\p{{L}}-]| \p{{Lu}}\p{{Ll}}| \p{{Lu}}\. \p{{Lu}})",
        usual=rf"\S+ \p{{Lu}}\. \S+|(?iU).* {_alternation_pattern(SURNAMES)}",
        listed=rf"(?iU)\A{_alternation_pattern(GIVEN_NAMES)}\b",
        excluded=_whole_word_pattern(PLACE_AND_ORG_WORDS),
        cues=_left_context_pattern(
            "dear doctor dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
            1,
        ),
        sequels=r"(?iU)\A,? (?:aged|born|geboren|lives|nacid[ao]|née?|said|says|was born|wrote)\b",
    ),
)
