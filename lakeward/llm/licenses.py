"""License detection using a positional inverted index of rare words.

A first pass computes the document frequency of each template word. The rarest words of each
template are then indexed by position. When a document contains an indexed word, each posting votes
for a start position of its template. Candidates with enough votes are verified: all key phrases
must match, and the IDF-weighted fraction of matching words must reach a threshold.

The index size depends only on the templates, and documents are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeward.llm.arrays import (
    count_pairs,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    build_struct_array,
)
from lakeward.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from lakeward.llm.tasks import Columns, map_blocks, with_computed_columns
from lakeward.llm.texts import ALPHANUMERIC, Words

_LICENSE_MATCHES_SCHEMA = (
    "n_words bigint, "
    "licenses array<struct<start: bigint, template: int, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches ordered by position.

    Each match has a ``start`` (the zero-based word offset of the template, negative if the text
    begins partway through the notice), the ``template`` index, its ``label``, and a ``score`` (the
    matched fraction of its IDF weight). Words are runs of letters and digits, with A-Z lowercased.

    The index has no false negatives at ``min_score``, so a template without key phrases is found
    wherever its words appear consecutively. Null or empty texts have no words and no matches. Long
    texts are not truncated, and matches at the same position are ordered by template. All rows,
    including duplicates, are preserved and count toward the IDF. Empty input yields empty output.
    The two columns overwrite existing columns of the same name; all others pass through.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    tokenized = _Templates.of(templates)
    index = _Index.of(tokenized, _compute_idf(docs, tokenized), min_score)
    return with_computed_columns(docs, index.scan, _LICENSE_MATCHES_SCHEMA, "text")


@dataclass(frozen=True)
class _Templates:
    """Tokenized templates, stored as concatenated word IDs from a shared vocabulary."""

    labels: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    mandatory: np.ndarray

    @classmethod
    def of(cls, templates: Sequence[LicenseTemplate]) -> "_Templates":
        words = Words.of(
            pa.array([template.text for template in templates]), ALPHANUMERIC
        )
        word_ids, vocabulary = words.numbered()
        mandatory = np.concatenate(
            [_mandatory_words(template) for template in templates]
        )
        labels = pa.array([template.label for template in templates])
        return cls(labels, vocabulary, word_ids, words.offsets, mandatory)

    def numbers_of(self, words: Words) -> np.ndarray:
        """Return each word's ID. Out-of-vocabulary words map to ``len(vocabulary)``."""
        word_ids = pc.index_in(words.spelled.to_arrow(), self.vocabulary)
        return word_ids.fill_null(len(self.vocabulary)).to_numpy()


@dataclass(frozen=True)
class _Index:
    """Inverted index in which the postings of word ``w`` span ``postings[w]:postings[w + 1]``."""

    templates: _Templates
    shares: np.ndarray
    min_score: float
    postings: np.ndarray
    posted_template: np.ndarray
    posted_position: np.ndarray
    votes_needed: np.ndarray

    @classmethod
    def of(cls, templates: _Templates, idf: np.ndarray, min_score: float) -> "_Index":
        lengths = np.diff(templates.offsets)
        template_ids = lengths_to_parent_indices(lengths)
        weights = idf[templates.words]
        norm_weights = weights / np.bincount(template_ids, weights)[template_ids]
        selected = [
            _select_rarest_positions(w, min_score)
            for w in np.split(norm_weights, templates.offsets[1:-1])
        ]
        indexed = np.concatenate(
            [offset + pos for offset, (pos, _) in zip(templates.offsets, selected)]
        )
        indexed = indexed[np.argsort(templates.words[indexed], kind="stable")]
        posting_offsets = lengths_to_offsets(
            np.bincount(templates.words[indexed], minlength=len(idf) + 1)
        )
        positions = ranges(0, lengths)[indexed]
        min_votes = np.array([votes for _, votes in selected])
        return cls(
            templates,
            norm_weights,
            min_score,
            posting_offsets,
            template_ids[indexed],
            positions,
            min_votes,
        )

    def scan(self, column: pa.Array) -> Columns:
        words = Words.of(column, ALPHANUMERIC)
        # Pad texts with out-of-vocabulary IDs so that matches cannot cross document boundaries.
        padding = int(np.diff(self.templates.offsets).max())
        word_ids = self.templates.numbers_of(words)
        oov_id = len(self.templates.vocabulary)
        word_ids = np.insert(word_ids, np.repeat(words.offsets, padding), oov_id)
        text_starts = lengths_to_offsets(words.counts + padding) + padding

        starts, template_ids = self._agreed_places(word_ids)
        scores = self._verify(word_ids, starts, template_ids)
        starts, template_ids, scores = (
            x[scores >= self.min_score] for x in (starts, template_ids, scores)
        )
        doc_indices = np.searchsorted(text_starts - padding, starts, "right") - 1
        matches = build_struct_array(
            start=starts - text_starts[doc_indices],
            template=template_ids,
            label=self.templates.labels.take(template_ids),
            score=scores,
        )
        return {
            "n_words": words.counts,
            "licenses": build_list_array(doc_indices, matches, len(column)),
        }

    def _agreed_places(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate start positions and template IDs that get enough posting votes."""
        posting_counts = np.diff(self.postings)[word_ids]
        hits = np.flatnonzero(posting_counts)
        posting_indices = ranges(self.postings[word_ids[hits]], posting_counts[hits])
        candidate_starts = (
            np.repeat(hits, posting_counts[hits])
            - self.posted_position[posting_indices]
        )
        starts, template_ids, votes = count_pairs(
            candidate_starts, self.posted_template[posting_indices]
        )
        has_enough_votes = votes >= self.votes_needed[template_ids]
        return starts[has_enough_votes], template_ids[has_enough_votes]

    def _verify(
        self, word_ids: np.ndarray, starts: np.ndarray, template: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's score, or 0 if a key phrase is missing."""
        lengths = np.diff(self.templates.offsets)[template]
        candidate_indices = lengths_to_parent_indices(lengths)
        expected_indices = ranges(self.templates.offsets[template], lengths)
        is_mismatch = (
            word_ids[ranges(starts, lengths)] != self.templates.words[expected_indices]
        )
        penalties = (
            np.where(
                self.templates.mandatory[expected_indices],
                1,
                self.shares[expected_indices],
            )
            * is_mismatch
        )
        return np.maximum(
            1 - np.bincount(candidate_indices, penalties, len(starts)), 0.0
        )


def _select_rarest_positions(
    weights: np.ndarray, min_score: float
) -> tuple[np.ndarray, int]:
    """Return the template positions to index and the number of votes every match is guaranteed.

    A match may omit words with a total weight of up to ``1 - min_score``. If the indexed words
    exceed that weight even without the rarest one, every match contains at least two of them.
    """
    rarest_first = np.argsort(-weights, kind="stable")
    max_missing_weight = 1 - min_score + 1e-9
    for votes in (2, 1):
        cutoffs = np.flatnonzero(
            np.cumsum(weights[rarest_first][votes - 1 :]) > max_missing_weight
        )
        if len(cutoffs):
            return rarest_first[: cutoffs[0] + votes], votes
    return rarest_first, 1


def _mandatory_words(template: LicenseTemplate) -> np.ndarray:
    def normalize(text: str) -> bytes:
        return b" " + Words.of(pa.array([text]), ALPHANUMERIC).spelled.data.tobytes()

    text = normalize(template.text)
    mandatory = np.zeros(len(text.split()), bool)
    for phrase in map(normalize, template.key_phrases or [template.text]):
        prefix, matched, _ = text.partition(phrase)
        if not matched.strip():
            raise ValueError(
                f"Every key phrase must be words of its template: {template}"
            )
        mandatory[len(prefix.split()) : len((prefix + matched).split())] = True
    return mandatory


def _compute_idf(docs: DataFrame, templates: _Templates) -> np.ndarray:
    """Compute the smoothed IDF of each template word over all documents."""
    count_frequencies = partial(_count_document_frequencies, templates=templates)
    counts = map_blocks(
        docs.select("text"), count_frequencies, "word int, documents bigint"
    )
    doc_freqs = np.zeros(len(templates.vocabulary) + 1)
    for word_id, total in counts.groupBy("word").sum("documents").collect():
        doc_freqs[word_id] = total
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1


def _count_document_frequencies(
    block: pa.RecordBatch, templates: _Templates
) -> Columns:
    """Return each word's document frequency, followed by the block's total document count."""
    words = Words.of(block["text"], ALPHANUMERIC)
    vocab_size = len(templates.vocabulary)
    word_ids = templates.numbers_of(words)
    in_vocab = np.flatnonzero(word_ids < vocab_size)
    _, present_ids, _ = count_pairs(words.owners[in_vocab], word_ids[in_vocab])
    doc_freqs = np.append(np.bincount(present_ids, minlength=vocab_size), len(block))
    return {"word": np.arange(vocab_size + 1), "documents": doc_freqs}
