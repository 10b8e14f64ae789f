"""Regex patterns for candidate secrets, and the features the random forest classifies them by."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 48

_PASSWORD_NAME = r"(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|identified by)s?\d{0,2})"
_SECRET_NAME = (
    r"(?<=(?i:(?:passw(?:or)?d|pwd)\w{0,24}|identified by"
    r"|(?:passphrase|pass|secret|token|key|credential|auth)s?\d{0,2}))"
)
# Separator between a name and its value: an operator, optionally after a type or the word "value".
_SEPARATOR = (
    r"""["'\]\\]{0,3}+(?::[ \t]*+&?[Ss]tr(?:ing)?|\s++value)?"""
    r"[ \t]*+(?:=>|:=|={1,3}+|:(?!//))"
)
# An opening quote, optionally escaped or preceded by a string literal prefix.
_QUOTE = r"""[bru@\\]?["'`]"""
_ASSIGNMENT = rf"(?>{_SEPARATOR})(?:(?<==)\s++(?={_QUOTE}))?+[ \t]*+(?:{_QUOTE})?+(?:Bearer |Basic )?+"
# After a secret name, no operator is required before a quoted argument or a word with a digit.
_ARGUMENT_PREFIX = (
    rf"""(?>(?:\(|["'],[ \t]*+){_QUOTE}"""
    rf"|[ \t]++(?:is:? )?+(?:{_QUOTE}|(?=[^\s\d=:]*+\d)))"
)
# Database clients that take the password directly after the "-p" flag.
_MYSQL_PASSWORD_FLAG = r"(?:mysql|mariadb)[^\n]{0,40} -p"
_URL_USER = r"://[^\s:@/]*+:"

_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s++[\w+/=]{16,}+)*+)"
)
_TOKEN_END = rf"(?:\.[\w+/-]{{16,}}+)*+(?:(?==)(?!{_SECRET_NAME})={{1,2}})?+"
# An unquoted value ends before whitespace, closing punctuation, or the next "name=" in a list.
# Function calls are excluded.
_UNQUOTED_VALUE = r"""(?![A-Za-z_.]++[(\[])(?:[^\s"'`<,;&.)]|[,;&.)](?!\w++=|[,;.)]?(?:[\s"']|$)))++"""


def _quoted_value_pattern(excluded: str) -> str:
    """Build a regex for a value up to its closing quote, escaped only if the opening quote is."""
    unescaped = (rf"(?<={q})(?:[^{q}\\{excluded}]|\\.)++(?={q})" for q in "\"'`")
    return "|".join([rf'(?<=\\")[^"\\{excluded}]++(?=\\")', *unescaped])


# After a secret name, match the whole value, including spaces for passwords. After any other name,
# match a single token, so that a harmless value never masks a secret embedded in it.
_NO_BLOCK_OR_URL = r"(?!-----BEGIN|\w++://)"
_SECRET_PREFIX = rf"(?>{_ASSIGNMENT}|{_ARGUMENT_PREFIX}){_NO_BLOCK_OR_URL}"
_NAMED_SECRET_PATTERNS = [
    "{}{}(?:{})".format(_PASSWORD_NAME, _SECRET_PREFIX, _quoted_value_pattern(r"\n")),
    "{}{}(?:{}|{})".format(
        _SECRET_NAME, _SECRET_PREFIX, _quoted_value_pattern(r"\s"), _UNQUOTED_VALUE
    ),
    rf"{_ASSIGNMENT}{_NO_BLOCK_OR_URL}[\w+/-]++{_TOKEN_END}",
]

# Matches a private key block, a URL or database client password, a named value, the content of an
# XML element with a secret name, or any long token.
CANDIDATE = "|".join(
    [
        _KEY_BLOCK,
        rf"""{_URL_USER}[^\s/"'<>]+(?=@)""",
        r""" -p(?<={})["']?+(?:{}|{})""".format(
            _MYSQL_PASSWORD_FLAG, _quoted_value_pattern(r"\n"), _UNQUOTED_VALUE
        ),
        rf"(?!\w)(?<=\w)(?={_SEPARATOR}|{_ARGUMENT_PREFIX})(?:{'|'.join(_NAMED_SECRET_PATTERNS)})",
        rf"(?=>){_SECRET_NAME}>[^<\n]++(?=</)",
        rf"(?<![\w+/-])[\w+/-]{{16,}}+{_TOKEN_END}",
    ]
)
# The part of a match that comes before the candidate itself.
CANDIDATE_PREFIX = rf"""^(?:(?:{_URL_USER}|{_ASSIGNMENT}| -p["']?+|{_ARGUMENT_PREFIX}|[ \t]++|>)(?=[\s\S]))?"""

# Words that are common in identifiers, paths and placeholders, but not in random keys.
DICTIONARY = """
    abstract access account action adapter admin api application array assets auth base blog buffer
    build builder cache change check class client code common component config connection content
    context control controller create current custom data database default delete demo description
    dist docs document download dummy element engine entry environment error event example exception
    factory fake field file filter first format from function get group handler header here home
    http image images index info input insert instance interface internal item java json key
    language last length library line list listener load local location main manager message method
    model module name network new news node number object option output package page param parser
    password path placeholder process product project property provider public query read record
    release replace report request resource response result sample script search secret server
    service session set settings size source start state static status stream string system table
    target test text the this time token type update user util value version view window with word
    write your
""".split()

# Context words that indicate a credential, and those that indicate a harmless value.
SECRET_WORDS = "secret|token|passw|passphrase|pwd|key|credential|auth|bearer"
HARMLESS_WORDS = (
    r"commit|revision|checksum|digest|hash|sha\d|md5|etag|integrity|uuid|guid|[\W_]id\b|^id\b"
    "|version|build|order|invoice|public|cache|primary|fingerprint"
)
PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|placeholder|your|change_?me|redacted|todo"
)

# Known service-specific key prefixes.
_KEY_PREFIX = (
    r"^(-----BEGIN|A[KS]IA[0-9A-Z]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-"
    r"|AIza|hf_|npm_|eyJ)"
)
_PLACEHOLDER_PATTERN = r"^(?:[$%]?[{(<\[]|[$%][A-Za-z_]+%?$)|^[A-Za-z_.]+[(\[]|^[a-z_]+\.[a-z_.]+$|([xX*0.])\1{4}"
# Values that describe a password field and are not actual passwords.
_KEYWORD = (
    r"(?i)^(?:true|false|yes|no|on|off|none|null|nil|undefined|required|optional|hidden|empty|text"
    r"|str|string|varchar|enter|invalid|incorrect|pass|passw(?:or)?[dt]|pwd)$"
)
_SETTINGS_PATH = (
    r"(?i)\.env|config|settings|credential|secret|deploy|\.(ya?ml|ini|properties|pem)$"
)
_SAMPLE_PATH = r"(?i)test|example|sample|fixture|docs?/|readme|changelog|lock|\.sum$"
_CHAR_CLASSES = ("[a-z]+", "[A-Z]+", "[0-9]+", "[^a-zA-Z0-9]+")


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Return a candidate's feature columns, keyed by name. All arguments must be non-null."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    n_runs = reduce(
        add, (F.regexp_count(value, F.lit(pattern)) for pattern in _CHAR_CLASSES)
    )
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    prev_word = F.regexp_extract(
        before, r"([\w-]+)(?:\W+(?:value|is|[Ss]tr(?:ing)?))?\W*$", 1
    )
    is_db_password = before.rlike(
        rf"""(?:{_MYSQL_PASSWORD_FLAG}|(?i:identified by) )["']?$"""
    )
    is_quoted = before.rlike("[\"'`>]$") & after.rlike(r"""^\\?["'`<]""")
    in_url = before.rlike(r"://[^\s/]*:$") & after.startswith("@")
    in_userinfo = in_url | before.rlike(r"\s(?:-u|--user) \S+:$")
    # In these contexts the value cannot be a variable name.
    is_literal = (
        is_quoted | before.rlike(r"(?:[A-Z]|--[\w-]+)=$") | value.rlike(r"^\d+$")
    )
    is_password_field = prev_word.rlike("(?i)(?:passw(?:or)?d|passphrase|pwd|_pass)$")
    is_assigned = before.rlike(rf"[=:>]\s*(?:{_QUOTE})?$")
    return {
        "length": length,
        "class_transitions": (n_runs - 1) / length,
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "separator_share": match_ratio("[-_/.]"),
        "symbol_share": match_ratio(r"[^\w\s/.-]"),
        "space_share": match_ratio(r"\s"),
        "character_classes": reduce(
            add, (value.rlike(pattern).cast("int") for pattern in _CHAR_CLASSES)
        ),
        "dictionary_coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "has_key_prefix": value.rlike(_KEY_PREFIX),
        "is_placeholder": value.rlike(
            f"{_PLACEHOLDER_PATTERN}|(?i:{PLACEHOLDER_WORDS})"
        ),
        "in_settings_path": path.rlike(_SETTINGS_PATH),
        "in_sample_path": path.rlike(_SAMPLE_PATH),
        "is_keyword": value.rlike(_KEYWORD),
        "is_assigned": is_assigned,
        "is_quoted": is_quoted,
        "is_password_literal": in_userinfo
        | is_db_password
        | (is_password_field & is_assigned & is_literal),
        "follows_password_word": prev_word.rlike("(?i)passw|passphrase|pwd|_pass$"),
        "follows_secret_word": prev_word.rlike(f"(?i){SECRET_WORDS}"),
        "follows_harmless_word": prev_word.rlike(f"(?i){HARMLESS_WORDS}"),
        "near_secret_word": before.rlike(f"(?i)({SECRET_WORDS}).{{0,16}}$"),
    }


def feature_array(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Assemble the :func:`features` into one array of doubles."""
    return F.array(
        *(col.cast("double") for col in features(value, before, after, path).values())
    )
