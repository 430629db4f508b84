"""Distinguish random strings from identifiers with two character-level Markov chains, using only Spark expressions."""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    from_json,
    initcap,
    instr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from bookyield.llm.expressions import let
from bookyield.llm.frames import sample_texts

# Characters used in keys and identifiers. All other characters map to one extra state.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1
# Characters commonly used in separator lines and placeholders.
_FILLER_CHARS = "-_/+xX0"
# Fraction of each state's probability mass that is spread uniformly, which bounds the score of any single transition.
_SMOOTHING = 0.01

# Common identifier words, so the model recognises normal code even if the training corpus contains none.
_CODE_WORDS = """
    abstract access account action adapter address admin analytics api application archive array async attribute auth
    backup base batch binary block body branch browser buffer build bundle button cache callback channel check class
    client cluster column command component config connection container content context controller count create
    current custom data database debug default delete deploy device directory display document download element
    enable endpoint engine error event exception execution export factory feature field file filter find format
    function get global graph group handler header helper http image import index input install instance interface
    item job json key layout length library limit list load local logger manager mapping max memory message method
    model module name network node null number object option output package page parser path policy pool process
    project property provider proxy public query queue reader record release remote request resource response result
    retry runtime schema search security server service session set size source static status storage stream string
    system table target task template test thread timeout type update user util validate value version view window
    worker wrapper writer xml zone
"""


def _state_indices(text: Column) -> Column:
    return transform(split(text, ""), lambda character: instr(lit(ALPHABET), character))


def _transition_indices(text: Column) -> Column:
    """Return the flattened transition matrix index of each pair of consecutive characters."""

    def to_transitions(states: Column) -> Column:
        return transform(
            F.slice(states, 2, size(states)),
            lambda state, i: states[i] * _NUM_STATES + state,
        )

    return let(_state_indices(text), to_transitions)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios, in bits, of the random chain against the non-random chain."""

    bits: Sequence[float]

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return a string's log-likelihood ratio in bits: positive if it looks random, negative otherwise."""
        # Spark constant-folds this into one literal, whereas an array of literals would be thousands of expressions.
        bits = from_json(lit(json.dumps(self.bits)), "array<double>")
        return aggregate(
            _transition_indices(text),
            lit(0.0),
            lambda acc, transition: acc + bits[transition],
        )


def fit_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Train both Markov chains on (sample, is_random) rows, ignoring rows with a null in either column.

    States unseen in a class get uniform transition probabilities, so with no samples every string scores zero bits.
    """
    transitions_df = samples_df.dropna(subset=["sample", "is_random"]).select(
        "is_random", explode(_transition_indices(col("sample")))
    )
    # Safe to collect: there are at most two rows per pair of states.
    counts = {
        (label, transition): count
        for label, transition, count in transitions_df.groupBy(*transitions_df.columns)
        .count()
        .collect()
    }
    state_totals = Counter()
    for (label, transition), count in counts.items():
        state_totals[label, transition // _NUM_STATES] += count

    def estimate_probability(label: bool, transition: int) -> float:
        frequency = (counts.get((label, transition), 0) + 1 / _NUM_STATES) / (
            state_totals[label, transition // _NUM_STATES] + 1
        )
        return (1 - _SMOOTHING) * frequency + _SMOOTHING / _NUM_STATES

    ratios = (
        estimate_probability(True, transition) / estimate_probability(False, transition)
        for transition in range(_NUM_STATES**2)
    )
    return RandomnessModel([round(math.log2(ratio), 2) for ratio in ratios])


def _seeded_choice(choices: Column, *seeds: Column) -> Column:
    return choices[pmod(F.hash(*seeds), size(choices))]


def _generate_identifier(words: Column) -> Column:
    """Join words in a common naming convention, possibly with a number or date, or generate a placeholder."""
    phrase = lower(array_join(words, " "))
    number = pmod(xxhash64(words), lit(10**16))
    styles = array(
        translate(phrase, " ", ""),
        *(translate(phrase, " ", separator) for separator in "_-/"),
        translate(upper(phrase), " ", "_"),
        translate(initcap(phrase), " ", ""),
        translate(initcap(phrase), " ", "-"),
        concat(translate(initcap(phrase), " ", ""), (number % 100).cast("string")),
        concat_ws("_", lower(words[0]), number.cast("string")),
        concat_ws(
            "-", words[0], date_from_unix_date(number % 25000).cast("string"), words[1]
        ),
        repeat(_seeded_choice(split(lit(ALPHABET), ""), number), 6),
        repeat(_seeded_choice(split(lit(_FILLER_CHARS), ""), number), 12),
    )
    return _seeded_choice(styles, words)


def _generate_random_string(seed: Column) -> Column:
    """Return the SHA-256 digest of `seed` in one of the encodings commonly used for keys."""
    digest = sha2(seed.cast("string"), 256)
    base64 = translate(F.base64(unhex(digest)), "=", "")
    alphanumeric = translate(base64, "+/", "")
    encodings = array(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    )
    return _seeded_choice(encodings, seed)


def generate_labelled_samples(
    docs: DataFrame, sample_bytes: int = 1 << 20, num_synthetic: int = 20_000
) -> DataFrame:
    """Generate (sample, is_random) training rows for a corpus without manual labels.

    Negative samples are identifiers built from the words in up to `sample_bytes` of the corpus, plus `num_synthetic`
    more built from common programming words. Positive samples are `num_synthetic` encoded digests.
    """

    def chunk_into_triples(words: Column) -> Column:
        return F.filter(
            transform(words, lambda _, i: F.slice(words, 3 * i + 1, 3)),
            lambda chunk: size(chunk) == 3,
        )

    corpus_words = regexp_extract_all("text", lit(r"\b[A-Za-z]+\b"), 0)
    corpus_triples_df = sample_texts(docs.select("text"), sample_bytes).select(
        explode(let(corpus_words, chunk_into_triples)).alias("words")
    )
    seeds_df = docs.sparkSession.range(num_synthetic)
    vocabulary = split(lit(" ".join(_CODE_WORDS.split())), " ")
    code_triples_df = seeds_df.select(
        array(
            *(
                _seeded_choice(vocabulary, col("id"), lit(position))
                for position in range(3)
            )
        )
    )
    identifiers_df = corpus_triples_df.union(code_triples_df).select(
        _generate_identifier(col("words")), lit(False)
    )
    return identifiers_df.union(
        seeds_df.select(_generate_random_string(col("id")), lit(True))
    ).toDF("sample", "is_random")
