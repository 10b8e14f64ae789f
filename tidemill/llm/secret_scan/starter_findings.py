"""Synthetic labelled findings to train on until reviewed findings from the target corpus exist.

Every value is generated from a hash of its row number. Each family pairs value types with leading
contexts, so the same forty hex digits appear as both a token and a commit hash, and ``token =``
precedes both keys and placeholders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.secret_scan.features import DICTIONARY
from tidemill.operators.frames import literal_array

_KEY_CONTEXTS = [
    'token = "',
    "TOKEN=",
    "api_key: ",
    '"apiKey": "',
    "client_secret='",
    "SECRET_KEY = '",
    "Authorization: Bearer ",
    "?access_token=",
    "the API key is ",
    "x-auth-token: ",
    "--token ",
    "aws_secret_access_key = ",
    "credentials: ",
    "my token is ",
]
_SHORT_KEY_CONTEXTS = [
    'api_key = "',
    "TOKEN=",
    "'token' => '",
    "<apiKey>",
    "authKey := `",
    "key: '",
    "--api-key ",
    'put("token", "',
    'SECRET_KEY = b"',
    'name="apiKey" value="',
]
_PASSWORD_CONTEXTS = [
    'password = "',
    "DB_PASSWORD=",
    '"passwd": "',
    "pwd: ",
    "Password: ",
    "secret: ",
    "<password>",
    "'password' => '",
    'password := "',
    "password:\t",
    "db_pass = '",
]
_ARGUMENT_CONTEXTS = [
    "--password ",
    "the password is ",
    'setPassword("',
    "WITH PASSWORD '",
    "('DB_PASSWORD', '",
]
_LITERAL_CONTEXTS = [
    'password = "',
    "DB_PASSWORD=",
    '"pwd": "',
    "--password=",
    "IDENTIFIED BY '",
]
_POLICY_CONTEXTS = [
    'password_field = "',
    "PASSWORD_MAX_AGE=",
    "password_timeout = ",
    'pwdHint: "',
]
_PROSE_CONTEXTS = [
    "the key ",
    "pass ",
    "a secret ",
    'the token "',
    "key('",
    "password ",
    "a key is ",
]
_FIELD_CONTEXTS = [
    "name = ",
    'value: "',
    "Note: ",
    "at 12:",
    '"size": ',
    "?page=",
    'class="',
    "id: ",
]
_URL_CONTEXTS = [
    "postgres://app:",
    "https://deploy:",
    "redis://:",
    "mongodb+srv://admin:",
]
_HARMLESS_CONTEXTS = [
    "commit ",
    "sha256: ",
    'checksum = "',
    '"integrity": "',
    "ETag: ",
    "request_id=",
    '"id": "',
    "md5 ",
    "revision ",
    "order ",
    "public_key = '",
    "cache_key: ",
    "uuid: ",
    "build ",
]
_PLAIN_CONTEXTS = [
    "",
    "and then ",
    "see ",
    "as shown in the ",
    "\n",
    "| ",
    "name = ",
    'value: "',
    "https:",
]
_KEY_PREFIXES = [
    "ghp_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
]
_PLACEHOLDERS = [
    "YOUR_API_KEY_HERE",
    "your-secret-token-here",
    "xxxxxxxxxxxxxxxxxxxx",
    "${DB_PASSWORD}",
    "<password>",
    "changeme",
    "********",
    "os.environ[",
    "get_secret(",
    "{{vault.token}}",
    "sk-xxxxxxxxxxxxxxxxxxxxxxxx",
    "0000000000000000",
    "example-token-1234",
    "self.password",
]
_SETTINGS = [
    "true",
    "None",
    "null",
    "string",
    "required",
    "Enter",
    "utf-8",
    "RS256",
    "v2",
]
_KEYWORDS = [
    "false",
    "required",
    "optional",
    "hidden",
    "undefined",
    "Password",
    "password",
]
_MESSAGES = [
    "Enter the",
    "must have 8 characters for",
    "Forgot your",
    "invalid",
    "Please choose a",
]
_PATHS = ["", "", "", "crawl", "src/client.py", "notes.txt"]
_SETTINGS_PATHS = [".env", "config/production.yml", "deploy/values.yaml"]
_SAMPLE_PATHS = [
    "README.md",
    "docs/setup.md",
    "package-lock.json",
    "tests/fixtures/users.json",
]
_TRAILING_CONTEXTS = ["", '"', "'\n", '",', " and more", "\n", ".", "</value>"]


def starter_findings(spark: SparkSession, per_family: int = 200) -> DataFrame:
    """Generate deterministic rows of ``value``, ``before``, ``after``, ``path``, ``is_secret``."""
    hexadecimal = F.col("hexadecimal")
    alphanumeric = F.col("mixed")
    digits = F.col("digits")
    row_hash = F.sha2(F.col("id").cast("string"), 512)
    base64_hash = F.regexp_replace(F.base64(F.unhex(row_hash)), r"[\s=]", "")
    length = _pick_literal([16, 20, 24, 32, 32, 40, 40, 48, 64], "length", "int")
    words = F.array(*(_pick_literal(DICTIONARY, f"word {n}") for n in range(6)))
    base_df = spark.range(per_family, numPartitions=1).withColumns(
        {
            "hexadecimal": F.left(row_hash, length),
            "encoded": F.left(base64_hash, length),
            "mixed": F.left(F.translate(base64_hash, "+/", ""), length),
            "digits": F.left(F.translate(row_hash, "abcdef", ""), length),
            "parts": F.slice(words, 1, _pick_literal([3, 4, 5, 6], "parts", "int")),
        }
    )
    random_keys = [hexadecimal, F.upper(hexadecimal), alphanumeric, F.col("encoded")]
    prefixed_keys = [
        F.concat(_pick_literal(_KEY_PREFIXES, "prefix"), alphanumeric),
        F.concat(F.lit("AKIA"), F.upper(F.left(alphanumeric, F.lit(16)))),
        F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), F.repeat("encoded", 20)),
    ]
    long_key = F.repeat(alphanumeric, _pick_literal([1, 2, 9], "repeats", "int"))
    passwords = [
        F.left(alphanumeric, _pick_literal([8, 10, 12, 14], "short", "int")),
        F.concat(
            F.get("parts", 0),
            F.left(digits, F.lit(3)),
            _pick_literal(["", "!", "#"], "mark"),
        ),
    ]
    symbol = _pick_literal([*",;&#!@$%^*+=:?~"], "inner mark")
    symbol_passwords = [
        F.concat(
            F.left(alphanumeric, F.lit(n)),
            symbol,
            F.substring(alphanumeric, n + 1, length),
        )
        for n, length in ((4, 5), (8, 8))
    ]
    symbol_passwords.append(
        F.array_join(F.split(F.left(alphanumeric, F.lit(11)), r"(?<=\G.{4})"), ";")
    )
    passphrase = F.concat_ws(
        " ", F.initcap(F.array_join("parts", " ")), F.left(alphanumeric, F.lit(4))
    )
    messages = [
        F.concat_ws(" ", _pick_literal(_MESSAGES, "message"), subject)
        for subject in (
            F.col("parts"),
            _pick_literal(["password", "new password", "secret"], "subject"),
        )
    ]
    camel_case = F.replace(F.initcap(F.array_join("parts", " ")), F.lit(" "))
    pseudoword = F.translate(F.left(hexadecimal, F.lit(24)), "0123456789", "eiounrstlh")
    identifiers = [
        camel_case,
        *(F.array_join("parts", separator) for separator in ("_", "-", "/")),
    ]
    prose_values = [pseudoword, F.initcap(pseudoword), F.upper(pseudoword), digits]
    short_word = F.left(
        pseudoword, _pick_literal([1, 2, 3, 5, 7, 9, 12], "word length", "int")
    )
    plain_values = [
        short_word,
        F.initcap(short_word),
        F.left(digits, _pick_literal([1, 2, 3, 4], "number length", "int")),
        _pick_literal(_SETTINGS, "setting"),
        F.array_join(F.slice("parts", 1, 2), "_"),
    ]
    weak_length = _pick_literal([5, 6, 7, 8, 10, 12, 15], "weak length", "int")
    weak_passwords = [
        F.left(value, weak_length)
        for value in (pseudoword, F.initcap(pseudoword), digits)
    ]
    variable_name = F.concat(
        F.get("parts", 0), _pick_literal(["Password", "Password2", "_input"], "ending")
    )
    uuid = F.regexp_replace(
        row_hash, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )

    families = [
        (True, [*random_keys, uuid], _KEY_CONTEXTS, _TRAILING_CONTEXTS),
        (True, prefixed_keys, _KEY_CONTEXTS + _PLAIN_CONTEXTS, _TRAILING_CONTEXTS),
        (
            True,
            [*passwords, *symbol_passwords, alphanumeric],
            _PASSWORD_CONTEXTS + _ARGUMENT_CONTEXTS,
            _TRAILING_CONTEXTS,
        ),
        (True, weak_passwords, _LITERAL_CONTEXTS, ['"', "'\n"]),
        (
            True,
            [passwords[0], symbol_passwords[1]],
            _SHORT_KEY_CONTEXTS,
            _TRAILING_CONTEXTS,
        ),
        (True, [passphrase], ['passphrase = "', "password: '"], ['"', "'"]),
        (
            True,
            [*passwords, symbol_passwords[0], long_key],
            _URL_CONTEXTS,
            ["@db.example.com/app"],
        ),
        (
            False,
            [passwords[0], *plain_values],
            _FIELD_CONTEXTS + _HARMLESS_CONTEXTS,
            _TRAILING_CONTEXTS,
        ),
        (
            False,
            plain_values,
            [*_KEY_CONTEXTS, *_SHORT_KEY_CONTEXTS, "secret: "],
            _TRAILING_CONTEXTS,
        ),
        (
            False,
            weak_passwords,
            _POLICY_CONTEXTS + _PROSE_CONTEXTS + _FIELD_CONTEXTS,
            _TRAILING_CONTEXTS,
        ),
        (False, plain_values, _PROSE_CONTEXTS + _ARGUMENT_CONTEXTS, _TRAILING_CONTEXTS),
        (
            False,
            [variable_name, *plain_values],
            ["password = ", "password: ", "pwd="],
            ["", ")", "\n"],
        ),
        (False, [_pick_literal(_KEYWORDS, "keyword")], _LITERAL_CONTEXTS, ['"', "'\n"]),
        (False, messages, ['password = "', '"password": "', "secret: '"], ['"', "'"]),
        (
            False,
            [*random_keys, uuid],
            _HARMLESS_CONTEXTS + _PLAIN_CONTEXTS,
            _TRAILING_CONTEXTS,
        ),
        (
            False,
            identifiers,
            _KEY_CONTEXTS + _PLAIN_CONTEXTS + _HARMLESS_CONTEXTS,
            _TRAILING_CONTEXTS,
        ),
        (
            False,
            prose_values,
            [*_PLAIN_CONTEXTS, "the key to ", "author ", "token "],
            _TRAILING_CONTEXTS,
        ),
        (
            False,
            [_pick_literal(_PLACEHOLDERS, "a")],
            _KEY_CONTEXTS + _PLAIN_CONTEXTS,
            _TRAILING_CONTEXTS,
        ),
        (
            False,
            [_pick_literal(_PLACEHOLDERS, "b")],
            _PASSWORD_CONTEXTS + _URL_CONTEXTS,
            [*_TRAILING_CONTEXTS, "@host"],
        ),
        (False, [F.get("parts", 0)], _PASSWORD_CONTEXTS, _TRAILING_CONTEXTS),
    ]
    templates = [
        _example_template(value, leading_contexts, trailing_contexts, is_secret)
        for is_secret, values, leading_contexts, trailing_contexts in families
        for value in values
    ]
    findings_df = base_df.select(
        "id", F.posexplode(F.array(*templates)).alias("kind_no", "kind")
    )
    sampled_contexts = (
        _pick(F.col("kind")[name], F.col("kind_no"), F.lit(name)).alias(name)
        for name in ("before", "after", "path")
    )
    return findings_df.select("kind.value", *sampled_contexts, "kind.is_secret")


def _example_template(
    value: Column,
    leading_contexts: list[str],
    trailing_contexts: list[str],
    is_secret: bool,
) -> Column:
    """Build a struct of a value, its label, and the contexts and paths to sample from."""
    boosted_paths = _SETTINGS_PATHS if is_secret else _SAMPLE_PATHS
    paths = _PATHS * 2 + _SETTINGS_PATHS + _SAMPLE_PATHS + boosted_paths
    return F.struct(
        value.alias("value"),
        literal_array(leading_contexts, "string").alias("before"),
        literal_array(trailing_contexts, "string").alias("after"),
        literal_array(paths, "string").alias("path"),
        F.lit(is_secret).alias("is_secret"),
    )


def _pick_literal(options: Sequence, salt: str, data_type: str = "string") -> Column:
    return _pick(literal_array(options, data_type), F.lit(salt))


def _pick(options: Column, *salts: Column) -> Column:
    return F.get(options, F.pmod(F.hash("id", *salts), F.size(options)))
