"""Detect and redact personal data (PII) with rules and a conditional random field (CRF) over word shapes.

Rules detect formats that can be validated: e-mail and IP addresses, card numbers and international
phone numbers. The CRF covers context-dependent or variable formats: names, street addresses, dates of
birth, national IDs, bank account numbers, local phone numbers and spelled-out e-mail addresses.
"""

from pyspark.sql import DataFrame

from chronomart.llm.documents import select_id_and_text
from chronomart.llm.personal_examples import generate_pii_examples
from chronomart.llm.scanning import Rule, Scanner
from chronomart.llm.tagging import train_tagger


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    digits = _digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


# The lookbehinds don't affect matches. They avoid retrying the pattern at every character of a long run.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        trigger=r"@[A-Za-z0-9-]+\.",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        accepts=lambda match: all(
            int("0" + octet.lstrip("0")[:4]) <= 255 for octet in match[0].split(".")
        ),
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger=r"[0-9](?:[ -]?[0-9]){11}",
        accepts=lambda match: is_card_number(match[0]),
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        accepts=lambda match: 9 <= len(_digits(match[0])) <= 15,
    ),
)

# CRF-tagged spans of these kinds must also pass format validation.
VALIDATORS = {
    "card_number": is_card_number,
    "bank_account": lambda text: text[:2].isalpha() and text[2:4].isdigit(),
    "spelled_email": lambda text: "dot" in text.lower(),
}


def personal_data_scanner(labelled_examples: DataFrame) -> Scanner:
    """Build a scanner from the rules and a CRF trained on labelled examples (see `generate_pii_examples`)."""
    return Scanner(RULES, train_tagger(labelled_examples), VALIDATORS)


def find_personal_data(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` (kind, start, end, by_rule) for each input row.

    Offsets are in code points. Null or empty text has no spans. Rows with a null id and duplicate rows
    are scanned normally.
    """
    scanner = scanner or personal_data_scanner(generate_pii_examples(docs.sparkSession))
    return select_id_and_text(docs).select("doc_id", scanner.find().alias("spans"))


def redact_personal_data(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """Replace each PII span in `text` with its kind, preserving all rows, columns and null values."""
    scanner = scanner or personal_data_scanner(generate_pii_examples(docs.sparkSession))
    return docs.withColumn("text", scanner.redact())
