"""Detect license notices using a positional inverted index of their rarest words.

Documents are processed entirely in Spark SQL. The index size depends on the templates rather than
the corpus, so it is embedded in the query plan as a literal and no text is shuffled.
"""

import json
import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.llm.license_templates import MARKERS, NOTICES, Template
from qxbook.scaleout.scratch import written

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters. A single translation
# lowercases A-Z and maps all separators to spaces, so tokenization needs no regular expression.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_NORMALIZATION_CHARS = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)

_TEMPLATES_TYPE = """array<struct<
    label: string, is_marker: boolean, words: array<string>, weights: array<double>,
    phrases: array<string>, min_score: double, slack: int>>"""
_POSTINGS_TYPE = "map<string, array<struct<template: int, position: int>>>"

# Round scores because floating-point error can leave a perfect match slightly below 1.
_SCORE_DECIMALS = 9


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Template] = NOTICES,
    markers: Sequence[Template] = MARKERS,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, ``n_words`` and ``matches``.

    Matches are in text order. Each has the template's ``label``, ``is_marker``, a zero-based word
    offset (``start``) and a ``score``: the fraction of the template's IDF weight found at the
    expected positions. A notice with inserted or deleted words can match at two adjacent offsets.

    The first pass computes the document frequency of each template word. Each template is then
    indexed by its highest-IDF words until the remaining words cannot reach its minimum score
    (prefix filtering), so every match contains an indexed word. The postings for a text's indexed
    words are deduplicated into one candidate per template and start offset. Each candidate is
    scored and must contain the key phrases.

    The input is read once. The first pass writes its counts to a scratch table and keeps a text
    only if it contains every key-phrase word of some template, since no other text can match.

    Only A-Z are lowercased. A null or empty text has no words and no matches, and runtime is linear
    in the text length. Rows are scanned independently, including those with null or duplicate IDs.
    Empty input produces empty output.
    """
    templates = [*markers, *notices]
    key_phrase_words = [
        _tokenize(" ".join(template.key_phrases)) for template in templates
    ]
    vocabulary = {
        word for template in templates for word in _tokenize(template.wording)
    }.union(*key_phrase_words)
    prefiltered_df = written(_screened(docs, vocabulary, key_phrase_words))
    idf = _compute_idf(prefiltered_df, vocabulary)
    entries = [
        _build_template_entry(template, idf, i < len(markers))
        for i, template in enumerate(templates)
    ]
    template_array = _json_literal(entries, _TEMPLATES_TYPE)
    words = F.col("words")
    num_templates = len(templates)

    def match_candidate(candidate: Column) -> Column:
        template_id = F.pmod(candidate, F.lit(num_templates))
        start = ((candidate - template_id) / num_templates).cast("int")
        return _match_template(
            words, F.get(template_array, template_id.cast("int")), start
        )

    candidates = _find_candidates(words, _build_postings(entries), num_templates)
    matches = F.array_compact(F.transform(candidates, match_candidate))
    tokenized_df = prefiltered_df.withColumn("words", _split_words("folded"))
    return tokenized_df.select("doc_id", "n_words", matches.alias("matches"))


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_CHARS)).split(" ")
        if word
    ]


def _split_words(text_col: str) -> Column:
    return F.array_remove(F.split(text_col, " "), "")


def _screened(
    docs: DataFrame, vocabulary: set[str], key_phrase_words: list[list[str]]
) -> DataFrame:
    """Return each row's ``n_words``, vocabulary words (``present``) and normalized text.

    The normalized text (``folded``) is empty for rows that cannot match any template.
    """
    tokenized_df = (
        docs.select(
            "doc_id",
            F.translate(F.coalesce("text", F.lit("")), *_NORMALIZATION_CHARS).alias(
                "folded"
            ),
        )
        .withColumn("words", _split_words("folded"))
        .withColumn(
            "present",
            F.array_intersect(
                "words", _json_literal(sorted(vocabulary), "array<string>")
            ),
        )
    )
    may_match = F.exists(
        _json_literal(key_phrase_words, "array<array<string>>"),
        lambda required_words: F.forall(
            required_words, lambda word: F.array_contains("present", word)
        ),
    )
    return tokenized_df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "present",
        F.when(may_match, F.col("folded")).otherwise("").alias("folded"),
    )


def _compute_idf(prefiltered_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    # Words are never empty, so use "" as a sentinel to count all documents in the same pass.
    words_df = prefiltered_df.select(
        F.explode(F.array_append("present", "")).alias("word")
    )
    doc_freq = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _build_template_entry(
    template: Template, idf: Mapping[str, float], is_marker: bool
) -> dict:
    words = _tokenize(template.wording)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "is_marker": is_marker,
        "words": words,
        "weights": [idf[word] / total_idf for word in words],
        "phrases": [
            f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases
        ],
        "min_score": template.min_score,
        "slack": template.slack,
    }


def _build_postings(entries: Sequence[dict]) -> dict[str, list[dict]]:
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        unindexed_weight = 1.0
        for position, weight in sorted(
            enumerate(entry["weights"]), key=lambda item: -item[1]
        ):
            if round(unindexed_weight, _SCORE_DECIMALS) < entry["min_score"]:
                break
            postings[entry["words"][position]].append(
                {"template": template_id, "position": position}
            )
            unindexed_weight -= weight
    return postings


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_candidates(
    words: Column, postings: Mapping[str, list], num_templates: int
) -> Column:
    """Return the sorted, distinct candidates, each encoded as ``start * num_templates + template``.

    Integers are used because ``array_distinct`` deduplicates them in linear time, unlike structs.
    """
    index = _json_literal(postings, _POSTINGS_TYPE)

    def lookup_candidates(word: Column, position: Column) -> Column:
        candidates = F.transform(
            index[word],
            lambda posting: (position - posting["position"]).cast("long")
            * num_templates
            + posting["template"],
        )
        return F.when(word.isin(list(postings)), candidates)

    return F.sort_array(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(words, lookup_candidates)))
        )
    )


def _match_template(words: Column, template: Column, start: Column) -> Column:
    def slice_with_slack(offset: Column, length: Column | int) -> Column:
        lower_bound = F.greatest(offset - template["slack"], F.lit(0))
        return F.slice(
            words,
            lower_bound + 1,
            F.greatest(offset + length + template["slack"] - lower_bound, F.lit(0)),
        )

    def score_word(word: Column, position: Column) -> Column:
        in_window = F.array_contains(slice_with_slack(start + position, 1), word)
        return F.when(in_window, template["weights"][position]).otherwise(0.0)

    matched_weight = F.aggregate(
        F.transform(template["words"], score_word), F.lit(0.0), lambda acc, x: acc + x
    )
    score = F.round(matched_weight, _SCORE_DECIMALS)
    passage = F.concat(
        F.lit(" "),
        F.array_join(slice_with_slack(start, F.size(template["words"])), " "),
        F.lit(" "),
    )
    has_phrases = F.forall(template["phrases"], lambda phrase: passage.contains(phrase))
    return F.when(
        has_phrases & (score >= template["min_score"]),
        F.struct(
            template["label"].alias("label"),
            template["is_marker"].alias("is_marker"),
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            score.alias("score"),
        ),
    )
