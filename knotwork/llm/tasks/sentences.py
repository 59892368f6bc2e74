"""Multiple-instance learning with a noisy-or model, where documents are the bags and sentences the instances."""

from __future__ import annotations

import unicodedata
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.llm.tasks.arrays import (
    expand_ranges,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
    run_start_mask,
)
from knotwork.llm.tasks.texts import join_as_lines, map_characters

_SENTENCE_TERMINATORS = "\n.!?…。！？"
_GAP, _END = 0, 1

# Word prefixes of these lengths are also features, so that learned weights generalize to inflected forms.
_STEM_LENGTHS = (4, 6)
_POSITION_FACTORS = mix64(np.arange(1, 257, dtype=np.uint64))

# L2 penalty that keeps the shared parameters finite when the classes are perfectly separable.
_SHARED_RIDGE = 1e-3


def _folded(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return ord(character.lower()[0])
    return _END if character in _SENTENCE_TERMINATORS else _GAP


@dataclass(frozen=True)
class Sentences:
    """The sentences of a batch of texts, with their hashed word and stem features. Each has at least one word."""

    per_doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    feature_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        joined, offsets = join_as_lines(texts)
        char_codes = map_characters(joined, _folded, np.uint32)
        in_word = char_codes > _END
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        lengths = ends - starts
        prefix_sums = np.zeros(lengths.sum() + 1, np.uint64)
        np.cumsum(
            char_codes[in_word] * _POSITION_FACTORS[expand_ranges(0, lengths) & 255],
            out=prefix_sums[1:],
        )
        word_offsets = lengths_to_offsets(lengths)[:-1]
        sentence_offsets = run_offsets(
            np.searchsorted(np.flatnonzero(char_codes == _END), starts)
        )
        word_sentences = lengths_to_parent_indices(np.diff(sentence_offsets))
        features = [prefix_sums[word_offsets + lengths] - prefix_sums[word_offsets]]
        feature_sentences = [word_sentences]
        for length in _STEM_LENGTHS:
            long_words = np.flatnonzero(lengths > length)
            features.append(
                ~(
                    prefix_sums[word_offsets[long_words] + length]
                    - prefix_sums[word_offsets[long_words]]
                )
            )
            feature_sentences.append(word_sentences[long_words])
        starts = starts[sentence_offsets[:-1]]
        ends = ends[sentence_offsets[1:] - 1]
        per_doc = np.diff(np.searchsorted(starts, offsets))
        doc_starts = np.repeat(offsets[:-1], per_doc)
        hashes = np.concatenate(features).view(np.int64)
        return cls(
            per_doc,
            starts - doc_starts,
            ends - doc_starts,
            hashes,
            np.concatenate(feature_sentences),
        )

    def matches(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of each cue occurrence, sorted and deduplicated."""
        cue_idx = (
            pc.index_in(self.features, pa.array(cues, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(cue_idx >= 0)
        pairs = np.sort(self.feature_sentences[hits] * len(cues) + cue_idx[hits])
        return np.divmod(pairs[run_start_mask(pairs)], max(1, len(cues)))


def count_features(texts: pa.Array, is_toxic: np.ndarray) -> pa.Table:
    """Return each feature's document frequency among the toxic texts and among the clean texts."""
    sentences = Sentences.of(texts)
    features = pa.array(sentences.features).dictionary_encode()
    n_features = len(features.dictionary)
    feature_docs = lengths_to_parent_indices(sentences.per_doc)[
        sentences.feature_sentences
    ]
    pairs = np.sort(feature_docs * n_features + features.indices.to_numpy())
    doc_idx, codes = np.divmod(pairs[run_start_mask(pairs)], max(1, n_features))
    n_toxic, n_clean = (
        np.bincount(codes[mask], minlength=n_features)
        for mask in (is_toxic[doc_idx], ~is_toxic[doc_idx])
    )
    return pa.table(
        {"feature": features.dictionary, "n_toxic": n_toxic, "n_clean": n_clean}
    )


def bags_of(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    """Convert each text to a bag: its sentence count and the (sentence, cue) index pairs of its cue occurrences."""
    sentences = Sentences.of(texts)
    (sentence_idx, cue_idx), doc_offsets = sentences.matches(cues), lengths_to_offsets(
        sentences.per_doc
    )
    hit_offsets = np.searchsorted(sentence_idx, doc_offsets)
    sentence_idx = sentence_idx - np.repeat(doc_offsets[:-1], np.diff(hit_offsets))
    columns = [
        pa.array(sentences.per_doc),
        list_array(sentence_idx, hit_offsets),
        list_array(cue_idx, hit_offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["n_sentences", "sentences", "cues"])


@dataclass(frozen=True)
class ToxicityModel:
    """A leaky noisy-or model. Hazards are additive, and a hazard ``h`` corresponds to probability ``1 - exp(-h)``.

    A sentence's logit is ``bias`` plus the ``weights`` of the ``cues`` it contains, and its hazard is the
    excess over that of a sentence with no cues. ``leak`` accounts for toxicity that no cue explains. It is
    added once per document and split across the sentences, so length alone cannot make a text toxic.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float = 0.0

    def hazards(self, logits: np.ndarray) -> np.ndarray:
        """Convert sentence logits to hazards, excluding the leak. Used by both fitting and scoring."""
        return np.maximum(0, np.logaddexp(0, logits) - np.logaddexp(0, self.bias))

    def assess(self, texts: pa.Array, min_sentence_score: float) -> pa.Array:
        sentences = Sentences.of(texts)
        (sentence_idx, cue_idx), doc_idx = sentences.matches(
            self.cues
        ), lengths_to_parent_indices(sentences.per_doc)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[cue_idx], len(doc_idx)
        )
        hazards = self.hazards(logits) + self.leak / sentences.per_doc[doc_idx]
        scores = -np.expm1(-hazards)
        doc_scores = 0.0 - np.expm1(-np.bincount(doc_idx, hazards, len(texts)))
        flagged = np.flatnonzero(scores >= min_sentence_score)
        spans = pa.StructArray.from_arrays(
            [sentences.starts[flagged], sentences.ends[flagged], scores[flagged]],
            ["start", "end", "score"],
        )
        spans_by_doc = list_array(
            spans, np.searchsorted(flagged, lengths_to_offsets(sentences.per_doc))
        )
        return pa.StructArray.from_arrays(
            [pa.array(doc_scores), spans_by_doc], ["score", "sentences"]
        )


def fit_noisy_or(
    bags: pa.Table,
    cues: np.ndarray,
    cue_priors: np.ndarray,
    ridge: float,
    max_steps: int,
) -> ToxicityModel:
    """Maximize the weighted likelihood of the bag labels with resilient propagation (Rprop).

    A document is toxic unless all its sentences are clean. Sentences with no cues contribute only
    through the leak, which is learned as the hazard that the bias gives a document of average length.
    Each weight is regularized towards a learned multiple of its cue's prior rather than towards 0;
    otherwise an insult that always co-occurs with others would get no weight.
    """
    n_sentences = bags["n_sentences"].to_numpy()
    sample_weights = bags["importance"].to_numpy()
    is_toxic = bags["label"].to_numpy()
    doc_offsets = lengths_to_offsets(n_sentences)
    hit_sentences = (
        doc_offsets[pc.list_parent_indices(bags["sentences"])]
        + pc.list_flatten(bags["sentences"]).to_numpy()
    )
    cued_sentences, sentence_idx = np.unique(hit_sentences, return_inverse=True)
    cue_idx = pc.list_flatten(bags["cues"]).to_numpy()
    doc_idx = np.searchsorted(doc_offsets, cued_sentences, side="right") - 1
    l2_penalties = np.append([_SHARED_RIDGE] * 2, np.full(len(cues), ridge))
    mean_sentences = n_sentences.mean()

    def build_model(params: np.ndarray) -> ToxicityModel:
        (bias, prior_scale), residuals = params[:2], params[2:]
        return ToxicityModel(
            cues,
            prior_scale * cue_priors + residuals,
            float(bias),
            float(mean_sentences * np.logaddexp(0, bias)),
        )

    def compute_gradient(model: ToxicityModel) -> np.ndarray:
        logits = model.bias + np.bincount(sentence_idx, model.weights[cue_idx])
        doc_hazards = (
            np.bincount(doc_idx, model.hazards(logits), len(bags)) + model.leak
        )
        grad_doc = sample_weights * np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0
        )
        grad_hazard = grad_doc[doc_idx] * (logits >= model.bias)
        grad_logit = grad_hazard * -np.expm1(-np.logaddexp(0, logits))
        grad_cue = np.bincount(cue_idx, grad_logit[sentence_idx], len(cues))
        grad_baseline = (
            mean_sentences * grad_doc.sum() - grad_hazard.sum()
        ) * -np.expm1(-np.logaddexp(0, model.bias))
        return np.append(
            [grad_logit.sum() + grad_baseline, grad_cue @ cue_priors], grad_cue
        )

    params = np.append([-np.log1p(mean_sentences), 1], np.zeros(len(cues)))
    step_sizes = np.full(len(params), 0.1)
    prev_sign = np.zeros(len(params))
    for _ in range(max_steps):
        sign = np.sign(compute_gradient(build_model(params)) + l2_penalties * params)
        step_sizes = np.minimum(
            1.0,
            step_sizes
            * np.select([sign * prev_sign > 0, sign * prev_sign < 0], [1.2, 0.5], 1.0),
        )
        if step_sizes[sign != 0].max(initial=0) < 1e-3:
            break
        prev_sign = np.where(sign * prev_sign >= 0, sign, 0)
        params -= prev_sign * step_sizes
    else:
        warnings.warn(
            f"the toxicity model has not converged in {max_steps} steps", stacklevel=3
        )
    return build_model(params)
