"""Default training data for PII detection: English templates filled with synthetic values.

This is a baseline. Union it with examples from the target corpus, especially for other languages.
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

_MONTH = one_of(
    *"January February March April May June July August September October November December".split()
)
_DATE = one_of(
    random_digits("19##-0#-1#", "20##-1#-0#", "1#/0#/19##", "0#/2#/20##", "2#.0#.19##"),
    concatenate(random_digits("#", "1#"), " ", _MONTH, random_digits(" 19##")),
    concatenate(_MONTH, random_digits(" #, 19##", " 2#, 20##")),
)
_ROAD = one_of("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard", "Ave", "Way")
_AT = one_of(" at ", " [at] ", " (at) ", "[at]", " AT ")
_DOT = one_of(" dot ", " [dot] ", " (dot) ", "[dot]", " DOT ")

_PII_GENERATORS = {
    "name": one_of(
        concatenate(capitalised, " ", capitalised),
        concatenate(capitalised, " ", capitalised, "-", capitalised),
    ),
    "address": concatenate(
        random_digits("# ", "## ", "### ", "#### "), capitalised, " ", _ROAD
    ),
    "birth_date": _DATE,
    "national_id": random_digits("###-##-####"),
    "bank_account": concatenate(
        random_string(string.ascii_uppercase, 2),
        random_digits("## #### #### #### #### ##", "## #### #### #### ####", "#" * 20),
    ),
    "card_number": random_digits(
        "#" * 16, "#### #### #### ####", "####-####-####-####"
    ),
    "local_phone": random_digits("(###) ###-####", "###-###-####", "###.###.####"),
    "spelled_email": concatenate(
        word, _AT, word, _DOT, one_of("com", "org", "net", "edu")
    ),
}
_OTHER_GENERATORS = {
    "surname": capitalised,
    "loose_phone": random_digits(
        "0## #### ####", "0#### ######", "###-####", "0# ## ## ## ##", "##########"
    ),
    "title": one_of("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Mrs"),
    "phone_cue": one_of("Phone:", "Tel:", "Tel.", "Mobile:", "Fax:", "call", "phone"),
    "date": _DATE,
    "number": random_digits(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "##.##",
        "#,###",
        "#########",
        "##-##",
        "####-####",
    ),
    "version": random_digits(
        "#.#", "#.##.#", "#", "#.#.####.###", "##.###.##.###", "###.###.###.###"
    ),
    "code": one_of(
        random_string(string.ascii_uppercase + string.digits, 5, 20),
        random_string(string.hexdigits[:16], 7, 40),
    ),
    "then": one_of(
        "", "", ".", ",", ";", ")", "\n", ", who", " and", " said", " or", " was", " to"
    ),
    "Word": capitalised,
    "word": word,
}

_TEMPLATES = (
    "my name is {name}{then}",
    "Name: {name}{then}",
    "{title} {name}{then}",
    "{word} {title} {name}{then}",
    "{title} {name:surname}{then}",
    "Dear {title} {name:surname}{then}",
    "Signed by {name} on {date}",
    "Regards, {name}{then}",
    "Please contact {name} at {local_phone}{then}",
    "The patient {name}, born {birth_date}{then}",
    "lives at {address}{then}",
    "Address: {address}{then}",
    "{address}{then}",
    "was born on {birth_date}{then}",
    "Date of birth: {birth_date}{then}",
    "DOB {birth_date}{then}",
    "SSN: {national_id}{then}",
    "{national_id}{then}",
    "IBAN {bank_account}{then}",
    "{bank_account}{then}",
    "card {card_number}{then}",
    "{card_number}{then}",
    "{version}{then} {card_number} {version}",
    "{local_phone}{then}",
    "{word} {local_phone}{then}",
    "+1 {local_phone} {card_number}",
    "{phone_cue} {local_phone:loose_phone}{then}",
    "write to {spelled_email}{then}",
    "{spelled_email}{then}",
    # Hard negatives: the remaining templates resemble PII but contain none.
    "Published on {date}",
    "Updated {date} by the {Word} {Word} team",
    "from {date} to {date}",
    "Order {number} costs {number}",
    "pages {number} and {number}.",
    "{number} {Word} {Word}",
    "{number} {word} {number}",
    "{Word} {Word} Version {version}.",
    "{version} {Word} {word}",
    "the {Word} {Word} {Word} is in {Word}.",
    "Its name is {word}, and the way to call it is {word}",
    "{word} at {word} {word} and at {word}.",
    "{code}",
    "{word}={code}",
    "{word}.{number}@{word}.{word}.com",
    "{word}",
    "{Word} {Word}{then}",
    "{number}{then}",
)


def generate_pii_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic sentences as `text` with labelled PII `spans`."""
    return examples_to_df(
        spark,
        generate_examples(
            _TEMPLATES,
            _PII_GENERATORS | _OTHER_GENERATORS,
            _PII_GENERATORS,
            count,
            seed,
        ),
    )
