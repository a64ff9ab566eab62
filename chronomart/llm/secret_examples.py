"""Default training data for secret detection: code, config and prose snippets with synthetic credentials.

All values are randomly generated when the table is built. None of them are real credentials.
"""

import string

from pyspark.sql import DataFrame, SparkSession

from chronomart.llm.examples import (
    capitalised,
    random_string,
    concatenate,
    examples_to_df,
    generate_examples,
    random_digits,
    one_of,
    word,
)

_BASE62 = string.ascii_letters + string.digits
_HEX = string.hexdigits[:16]

_GENERATORS = {
    "random": random_string(_BASE62, 20, 48),
    "prefixed": one_of(
        concatenate(
            one_of("ghp_", "gho_", "glpat-", "sk-", "sk_live_", "npm_", "hf_"),
            random_string(_BASE62, 20, 48),
        ),
        concatenate(
            "xoxb-",
            random_digits("###########-############-"),
            random_string(_BASE62, 24),
        ),
    ),
    "signed": concatenate(
        "eyJ",
        random_string(_BASE62, 17, 40),
        ".eyJ",
        random_string(_BASE62, 30, 90),
        ".",
        random_string(_BASE62, 43),
    ),
    "chosen": one_of(
        concatenate(one_of(word, capitalised), random_digits("#", "##", "####")),
        concatenate(capitalised, one_of("!", "#", "_", "-"), word, random_digits("##")),
        random_string(_BASE62, 10, 18),
    ),
    "base64": random_string(_BASE62 + "+/", 40),
    "block": random_string(_BASE62 + "+/", 64),
    "key_name": one_of(
        "ACCESS_KEY",
        "access_key",
        "SECRET_KEY",
        "private_key",
        "auth",
        "credentials",
        "DB_PASS",
        "pwd",
    ),
    "plain_name": one_of(
        "name",
        "host",
        "id",
        "path",
        "user",
        "version",
        "sort_key",
        "checksum",
        "etag",
        word,
    ),
    "is": one_of("=", " = ", ": "),
    "key_type": one_of("", "RSA ", "EC ", "OPENSSH "),
    "digest": random_string(_HEX, 7, 64),
    "uuid": concatenate(
        random_string(_HEX, 8),
        *[concatenate("-", random_string(_HEX, 4))] * 3,
        "-",
        random_string(_HEX, 12)
    ),
    "identifier": concatenate(word, capitalised, capitalised, one_of("", capitalised)),
    "number": random_digits(
        "#", "###", "#.#", "##.###.##.###", "#" * 16, "+# (###) ###-####"
    ),
    "numbered": concatenate(word, random_digits("#", "##")),
    "word": word,
}

_TEMPLATES = (
    "Authorization: Bearer {secret:random}",
    'curl -H "Authorization: Bearer {secret:signed}"',
    "Authorization: Basic {secret:random}",
    "{secret:signed}",
    "{secret:prefixed}",
    '{word}{is}"{secret:prefixed}"',
    "export {word}={secret:prefixed}",
    "{key_name}{is}{secret:random}",
    '{word}_{key_name}{is}"{secret:base64}"',
    "{key_name}{is}'{secret:chosen}'",
    '"{key_name}": "{secret:random}",',
    "X-Api-Key: {secret:random}",
    "postgres://{word}:{secret:chosen}@{word}.example.com/{word}",
    "{word}://{word}:{secret:chosen}@{numbered}:{number}",
    "{word} --user {word} --password {secret:chosen}",
    "the password is {secret:chosen}",
    "Log in with password {secret:chosen}.",
    "my API key is {secret:random}",
    "\n-----BEGIN {key_type}PRIVATE KEY-----\n{secret:block}\n{secret:block}\n-----END PRIVATE KEY-----\n",
    # The remaining templates are negative examples that only resemble secrets.
    "\n-----BEGIN CERTIFICATE-----\n{block}\n{block}\n-----END CERTIFICATE-----\n",
    "\n-----BEGIN PUBLIC KEY-----\n{block}\n-----END PUBLIC KEY-----\n",
    "commit {digest}",
    "{digest}",
    "{plain_name}{is}{uuid}",
    '{plain_name}{is}"{digest}"',
    "{plain_name}{is}{numbered}",
    '"{plain_name}": "{word}",',
    "{key_name}{is}{identifier}({word})",
    "{key_name}{is}${{{key_name}}}",
    "{identifier}.{identifier}({number});",
    "https://{word}.example.com:{number}/{word}/{numbered}",
    "{word}.{number}@{numbered}.example.com",
    "the password is {word} and the key is {word}",
    "{number} {numbered}",
    "{word}_{word}-{word}",
    "\n{word}.\n",
    "{word}",
)


def generate_secret_examples(
    spark: SparkSession, count: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic snippets, each with its `text` and the `spans` of its secrets."""
    return examples_to_df(
        spark, generate_examples(_TEMPLATES, _GENERATORS, {"secret"}, count, seed)
    )
