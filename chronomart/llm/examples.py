"""Generate a small labelled training set for a tagger from sentence templates. All values are synthetic."""

import string
from collections.abc import Callable, Collection, Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from chronomart.session import create_literal_df

TextGenerator = Callable[[Random], str]
Example = tuple[str, list[dict]]

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_FUNCTION_WORDS = """a an and are as at be by for from he i in is it not of on or she that the this to was we
    with you das den der die ein mit und von zu de du en et la le les que un el los no por se y""".split()
_SYLLABLES = [
    onset + vowel + coda
    for onset in "bdfgklmnprstv"
    for vowel in "aeiouéö"
    for coda in ("", "n", "r")
]


def one_of(*choices: str | TextGenerator) -> TextGenerator:
    """Return a text generator that picks one of `choices` at random, calling it if it is a generator."""

    def generate(chance: Random) -> str:
        choice = chance.choice(choices)
        return choice if isinstance(choice, str) else choice(chance)

    return generate


def concatenate(*parts: str | TextGenerator) -> TextGenerator:
    """Return a text generator that concatenates literal strings and generated values."""
    return lambda chance: "".join(
        part if isinstance(part, str) else part(chance) for part in parts
    )


def random_string(
    alphabet: str, min_length: int, max_length: int | None = None
) -> TextGenerator:
    """Return a text generator for random strings drawn from `alphabet`."""
    return lambda chance: "".join(
        chance.choices(alphabet, k=chance.randint(min_length, max_length or min_length))
    )


def random_digits(*masks: str) -> TextGenerator:
    """Return a text generator that picks a mask and replaces each # with a random digit."""
    return lambda chance: "".join(
        chance.choice(string.digits) if c == "#" else c for c in chance.choice(masks)
    )


def word(chance: Random) -> str:
    """Generate a pronounceable pseudoword."""
    return "".join(
        chance.choices(_SYLLABLES, k=chance.choice((1, 1, 2, 2, 2, 3, 3, 4, 6, 10)))
    )


def capitalised(chance: Random) -> str:
    """Generate a capitalised pseudoword that resembles a proper noun."""
    return "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4))).capitalize()


def _generate_filler(chance: Random) -> str:
    """Generate filler text with no entities. It usually resembles prose, and sometimes a list or noise."""
    apply_case = chance.choice([str] * 6 + [str.title, str.upper])
    function_word_rate = chance.choice((0.4, 0.4, 0.4, 0.0, 0.0, 1.0))
    symbols = one_of(
        *(symbol * count for symbol in string.punctuation for count in (1, 2, 3, 4))
    )
    punctuation = one_of("", "", "", "", "", ",", ".")
    generate_suffix = chance.choice(
        [punctuation] * 4
        + [one_of("")] * 2
        + [concatenate(punctuation, symbols), concatenate(punctuation, " ", symbols)]
    )
    words = []
    for _ in range(chance.choice((0, 0, 1, 3, 6, 12, 25))):
        token = (
            chance.choice(_FUNCTION_WORDS)
            if chance.random() < function_word_rate
            else word(chance)
        )
        starts_sentence = words[-1].endswith(".") if words else chance.random() < 0.5
        words.append(
            apply_case(token.capitalize() if starts_sentence else token)
            + generate_suffix(chance)
        )
    return " ".join(words)


def generate_examples(
    templates: Sequence[str],
    generators: Mapping[str, TextGenerator],
    kinds: Collection[str],
    count: int,
    seed: int,
) -> list[Example]:
    """Generate `count` examples by filling the templates round-robin and padding each with filler text.

    A `{name}` placeholder is filled by the generator of that name, and is labelled as a span if the name
    is in `kinds`. Use `{name:generator}` to take the value from a different generator.
    """
    chance, examples = Random(seed), []
    for i in range(count):
        text = f"{_generate_filler(chance)} ".lstrip()
        spans = []
        for literal, name, generator_name, _ in string.Formatter().parse(
            templates[i % len(templates)]
        ):
            text += literal
            value = generators[generator_name or name](chance) if name else ""
            if name in kinds:
                spans.append(
                    {"kind": name, "start": len(text), "end": len(text) + len(value)}
                )
            text += value
        examples.append((f"{text} {_generate_filler(chance)}".rstrip(), spans))
    return examples


def examples_to_df(spark: SparkSession, examples: Sequence[Example]) -> DataFrame:
    """Convert examples to a DataFrame with the schema expected by `train_tagger`."""
    return create_literal_df(spark, examples, LABELLED_SCHEMA)
