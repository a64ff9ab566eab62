"""Detect credentials using regex rules and a conditional random field (CRF) with BIO tagging.

Rules match assignments to well-known names, access key ids and long hexadecimal strings. The CRF adds
bearer and vendor tokens, passwords in URLs, commands and prose, and private key bodies. Its features
are each token's shape, the surrounding words, and the type of file and line the token is in.
"""

import numpy as np
from pyspark.sql import DataFrame

from chronomart.llm.documents import select_id_and_text
from chronomart.llm.scanning import Rule, Scanner
from chronomart.llm.secret_examples import generate_secret_examples
from chronomart.llm.tagging import Attribute, Tokens, tokenize, train_tagger
from chronomart.llm.texts import BLANK

RULES = (
    Rule(
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        trigger=r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=]""",
        accepts=lambda match: len(match[1]) >= 6,
    ),
    Rule(
        "access",
        r"AKIA[A-Z0-9]+",
        trigger="AKIA",
        accepts=lambda match: len(match[0]) >= 20,
    ),
    Rule("hex", r"[0-9a-f]{24,}", trigger=r"[0-9a-f]{24}"),
)

_CODE_SYMBOLS = [ord(symbol) for symbol in "=:;{}_\"'/"]
_CODE_DENSITY_THRESHOLDS = (0.02, 0.1, 0.25)
_BEGIN, _PRIVATE = tokenize(["begin private"]).word[:2]


def file_features(texts: list[str], tokens: Tokens) -> list[Attribute]:
    """Return per-token features: the file's code symbol density and the line type, including private key body."""
    symbol_counts = np.bincount(
        tokens.row, np.isin(tokens.form, _CODE_SYMBOLS), len(texts)
    )
    code_density_bin = np.searchsorted(
        _CODE_DENSITY_THRESHOLDS, symbol_counts / np.bincount(tokens.row)
    )
    line_ids = np.cumsum(~tokens.in_line) - ~tokens.in_line

    def any_per_line(token_mask: np.ndarray) -> np.ndarray:
        line_mask = np.zeros(line_ids[-1] + 1, bool)
        line_mask[line_ids[token_mask]] = True
        return line_mask

    has_assignment = any_per_line((tokens.form == ord("=")) | (tokens.form == ord(":")))
    has_whitespace = any_per_line(tokens.in_line & (tokens.classes & BLANK > 0))
    is_key_header = any_per_line(tokens.word == _BEGIN) & any_per_line(
        tokens.word == _PRIVATE
    )
    # A key body is the run of whitespace-free lines after its header, within the same file.
    is_boundary = has_whitespace | any_per_line(np.diff(tokens.row, prepend=-1) > 0)
    is_key_body = (
        is_key_header[
            np.maximum.accumulate(np.arange(len(has_whitespace)) * is_boundary)
        ]
        & ~is_boundary
    )
    return [
        Attribute(code_density_bin[tokens.row], len(_CODE_DENSITY_THRESHOLDS) + 1),
        Attribute(
            np.where(is_key_body, 4, 2 * has_assignment + has_whitespace)[line_ids], 5
        ),
    ]


def secret_scanner(training_data: DataFrame) -> Scanner:
    """Build a scanner from the rules and a CRF trained on labelled data, e.g. from `generate_secret_examples`."""
    return Scanner(RULES, train_tagger(training_data, file_features))


def find_secrets(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Return one row per row of `docs`: `doc_id` and its secret `spans` (kind, start, end, by_rule).

    Offsets are in code points, and an assignment's span includes the variable name. Null or empty text
    has no spans. Rows with a null id and duplicate rows are scanned like any other.
    """
    scanner = scanner or secret_scanner(generate_secret_examples(docs.sparkSession))
    return select_id_and_text(docs).select("doc_id", scanner.find().alias("spans"))
