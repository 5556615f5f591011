"""A linear-chain conditional random field (CRF) token tagger and a document-level toxicity score.

See Lafferty, McCallum and Pereira, "Conditional random fields", 2001. Each token's features are the
word itself and its prefixes, so the model generalises to word forms not seen in training.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from viewledger.llm.batches import chunked
from viewledger.llm.toxicity.chain import marginals
from viewledger.llm.words import HashIndex, TokenizedTexts, unicode_alphabet

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 16
_CUE_EVIDENCE = 12.0
"""Minimum log-likelihood ratio, against chance, of a cue's association with toxic texts."""
_CUE_DOUBT = 0.5
"""Smoothing pseudocount added to each cue's occurrences in clean texts."""
_CUE_PASSES = 5
_CUE_STRENGTH = 0.5
"""Minimum total cue strength for a token to be labelled toxic."""
_CRF_STEPS = 1500
_CRF_BATCH_CHARS = 1 << 14
_LEARNING_RATE = 0.7
_L2_PENALTY = 0.1


class CrfTagger(NamedTuple):
    """CRF parameters. Only features seen on a toxic token have a weight."""

    features: HashIndex
    weights: np.ndarray
    """One weight per feature, followed by the bias and the toxic-to-toxic transition weight."""


class ToxicityModel(NamedTuple):
    """A CRF tagger and a logistic regression that maps its marginals to a document score."""

    alphabet: np.ndarray
    tagger: CrfTagger
    calibration: np.ndarray


class _TokenChain(NamedTuple):
    """Sparse features for a batch of texts, stored as (token index, feature index) pairs."""

    opens_text: np.ndarray
    tokens: np.ndarray
    features: np.ndarray


def fit(
    texts: Sequence[str], labels: Sequence[bool], sample_weights: Sequence[float]
) -> ToxicityModel:
    """Fit a model to labelled texts, weighted by the number of documents each represents.

    Token labels are derived from document labels: a token is toxic if its text is toxic and it has
    a *cue*, one of the features most predictive of toxic texts.
    """
    alphabet = unicode_alphabet()
    labels = np.array(labels, bool)
    batches = list(
        chunked(range(len(texts)), lambda i: len(texts[i]), _CRF_BATCH_CHARS)
    )
    text_batches = [[texts[i] for i in batch] for batch in batches]
    unique_indices = _deduplicate_texts(texts, alphabet)
    cues, strengths = _find_cues(
        [texts[i] for i in unique_indices], labels[unique_indices], alphabet
    )
    token_labels = []
    for batch, batch_texts in zip(batches, text_batches, strict=True):
        tokens = TokenizedTexts(batch_texts, alphabet)
        has_cue = (
            _sum_token_weights(_build_chain(tokens, cues), strengths) >= _CUE_STRENGTH
        )
        token_labels.append(has_cue & np.repeat(labels[batch], np.diff(tokens.firsts)))

    tagger = fit_tagger(text_batches, token_labels, alphabet)
    feature_batches = [np.empty((0, 3))]
    for batch_texts in text_batches:
        tokens = TokenizedTexts(batch_texts, alphabet)
        feature_batches.append(_document_features(tokens, tag(tokens, tagger)))
    features = np.concatenate(feature_batches)
    sample_weights = np.array(sample_weights)
    calibration = _fit_logistic(features, labels, sample_weights)
    if calibration[-1] > 0:
        # Refit without the length feature: length may lower the score but must never raise it.
        calibration = np.append(
            _fit_logistic(features[:, :-1], labels, sample_weights), 0.0
        )
    return ToxicityModel(alphabet, tagger, calibration)


def fit_tagger(
    batches: Sequence[Sequence[str]], labels: Sequence[np.ndarray], alphabet: np.ndarray
) -> CrfTagger:
    """Fit the CRF by maximising token label likelihood with AdaGrad, one batch per step."""
    toxic_hashes = [np.empty(0, np.uint64)]
    for texts, is_toxic in zip(batches, labels, strict=True):
        toxic_hashes.append(
            np.unique(_hash_features(TokenizedTexts(texts, alphabet))[:, is_toxic])
        )
    features = HashIndex(np.unique(np.concatenate(toxic_hashes)))
    chains = [
        _build_chain(TokenizedTexts(texts, alphabet), features) for texts in batches
    ]

    weights = np.append(np.zeros(len(features.hashes)), [-10.0, 0.0])
    squared_grad_sum = np.full(len(weights), 1e-2)
    epochs = min(-(-_CRF_STEPS // max(len(batches), 1)), 50)
    for batch_idx in np.random.default_rng(0).permutation(
        np.repeat(range(len(batches)), epochs)
    ):
        chain = chains[batch_idx]
        is_toxic = labels[batch_idx]
        token_probs, pair_probs = _chain_marginals(chain, weights)
        error = is_toxic - token_probs
        toxic_pairs = (is_toxic[:-1] & is_toxic[1:] & ~chain.opens_text[1:]).sum()
        feature_grad = np.bincount(
            chain.features, error[chain.tokens], len(features.hashes)
        )
        gradient = np.append(
            feature_grad, [error.sum(), toxic_pairs - pair_probs.sum()]
        )
        squared_grad_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return CrfTagger(features, weights)


def tag(tokens: TokenizedTexts, tagger: CrfTagger) -> np.ndarray:
    """Return the probability that each token is toxic."""
    return _chain_marginals(_build_chain(tokens, tagger.features), tagger.weights)[0]


def judge(
    texts: Sequence[str], model: ToxicityModel
) -> list[tuple[float, list[tuple[int, int]]]]:
    """Return each text's score and the code point spans of consecutive tokens predicted toxic."""
    tokens = TokenizedTexts(texts, model.alphabet)
    probs = tag(tokens, model.tagger)
    scores = _sigmoid(_document_features(tokens, probs) @ model.calibration) * (
        np.diff(tokens.firsts) > 0
    )
    spans, previous = [[] for _ in texts], None
    flagged = np.flatnonzero(probs >= 0.5)
    for token_idx, text_idx in zip(
        flagged.tolist(), tokens.text_of(flagged).tolist(), strict=True
    ):
        start, end = (
            int(pos[token_idx] - tokens.origins[text_idx])
            for pos in (tokens.starts, tokens.ends)
        )
        if previous == (token_idx - 1, text_idx):
            start = spans[text_idx].pop()[0]
        spans[text_idx].append((start, end))
        previous = (token_idx, text_idx)
    return list(zip(scores.tolist(), spans, strict=True))


def _hash_features(tokens: TokenizedTexts) -> np.ndarray:
    """Return a matrix of hashes with one row per feature type and one column per token."""
    stem_ends = (
        np.minimum(tokens.starts + length, tokens.ends) for length in _STEM_LENGTHS
    )
    hashes = [tokens.hash(tokens.starts, ends) for ends in (tokens.ends, *stem_ends)]
    return np.array(hashes) + np.arange(len(hashes), dtype=np.uint64)[:, None]


def _build_chain(tokens: TokenizedTexts, features: HashIndex) -> _TokenChain:
    count = len(tokens.starts)
    positions, feature_ids = features.find(_hash_features(tokens).ravel())
    is_first = np.bincount(tokens.firsts, minlength=count + 1)[:count] > 0
    return _TokenChain(
        is_first,
        (positions % max(count, 1)).astype(np.int32),
        feature_ids.astype(np.int32),
    )


def _sum_token_weights(chain: _TokenChain, weights: np.ndarray) -> np.ndarray:
    return np.bincount(chain.tokens, weights[chain.features], len(chain.opens_text))


def _chain_marginals(
    chain: _TokenChain, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return marginals(
        _sum_token_weights(chain, weights) + weights[-2], weights[-1], chain.opens_text
    )


def _deduplicate_texts(texts: Sequence[str], alphabet: np.ndarray) -> list[int]:
    """Return the indices of texts whose shingle sketch is at least half unseen.

    Near-duplicates are dropped because they provide no independent evidence.
    """
    seen, unique_indices = set(), []
    for i, text in enumerate(texts):
        tokens = TokenizedTexts([text], alphabet)
        shingles = tokens.hash(
            tokens.starts[: 1 - _SHINGLE_WORDS], tokens.ends[_SHINGLE_WORDS - 1 :]
        )
        sketch = set(np.unique(shingles)[:_SKETCH_SIZE].tolist())
        if 2 * len(sketch & seen) <= len(sketch):
            unique_indices.append(i)
        seen |= sketch
    return unique_indices


def _find_cues(
    texts: Sequence[str], is_toxic: np.ndarray, alphabet: np.ndarray
) -> tuple[HashIndex, np.ndarray]:
    """Return the features significantly associated with toxic texts, and their strengths.

    Expectation maximisation splits responsibility for each toxic text among its cues, so a feature
    that only co-occurs with real cues gets almost none. Strengths are normalised so 1 is typical.
    """

    def extract_features(text_idx: int) -> np.ndarray:
        """Return the features of each distinct word. A stem counts once per word form."""
        features = _hash_features(TokenizedTexts([texts[text_idx]], alphabet))
        return features[:, np.unique(features[0], return_index=True)[1]].ravel()

    hashes, counts = _count_hashes(map(extract_features, np.flatnonzero(is_toxic)))
    candidates = HashIndex(hashes[counts > 2])
    toxic_counts = counts[counts > 2]
    total_counts = toxic_counts.copy()
    total_features = counts.sum()
    for features in map(extract_features, np.flatnonzero(~is_toxic)):
        np.add.at(total_counts, candidates.find(features)[1], 1)
        total_features += len(features)

    toxic_rate = toxic_counts / (total_counts + 1e-9)
    base_rate = (counts.sum() + 1) / (total_features + 2)
    log_ratio = toxic_counts * np.log(toxic_rate / base_rate)
    log_ratio += (total_counts - toxic_counts) * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    is_cue = (toxic_rate > (1 + base_rate) / 2) & (log_ratio >= _CUE_EVIDENCE)
    cues = HashIndex(candidates.hashes[is_cue])
    smoothed_counts = total_counts[is_cue] + _CUE_DOUBT

    matches = [np.empty(0, int)]
    matches += [
        cues.find(features)[1]
        for features in map(extract_features, np.flatnonzero(is_toxic))
    ]
    text_ids = np.repeat(range(len(matches)), [len(ids) for ids in matches])
    cue_ids = np.concatenate(matches)
    strengths = toxic_counts[is_cue] / smoothed_counts
    for _ in range(_CUE_PASSES):
        responsibilities = (
            strengths[cue_ids] / np.bincount(text_ids, strengths[cue_ids])[text_ids]
        )
        strengths = (
            np.bincount(cue_ids, responsibilities, len(strengths)) / smoothed_counts
        )
    typical_strength = (strengths[cue_ids] ** 2).sum() / max(
        strengths[cue_ids].sum(), 1e-9
    )
    return cues, strengths / max(typical_strength, 1e-9)


def _count_hashes(arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and their counts, reading the arrays in chunks to limit memory."""
    hashes = np.empty(0, np.uint64)
    counts = np.empty(0, np.int32)
    for chunk in chunked(arrays, len):
        chunk_hashes, chunk_counts = np.unique(
            np.concatenate(chunk), return_counts=True
        )
        positions = np.searchsorted(hashes, chunk_hashes)
        is_new = positions == np.searchsorted(hashes, chunk_hashes, side="right")
        counts[positions[~is_new]] += chunk_counts[~is_new]
        hashes = np.insert(hashes, positions[is_new], chunk_hashes[is_new])
        counts = np.insert(counts, positions[is_new], chunk_counts[is_new])
    return hashes, counts


def _document_features(tokens: TokenizedTexts, probs: np.ndarray) -> np.ndarray:
    """Return each text's features: an intercept, log soft count of toxic tokens, and log length.

    Marginals are squared so that many low probabilities in a long text do not add up to a high score.
    """
    lengths = np.diff(tokens.firsts)
    toxic_counts = np.bincount(
        np.repeat(range(len(lengths)), lengths), probs**2, len(lengths)
    )
    return np.column_stack(
        [np.ones(len(lengths)), *np.log1p([toxic_counts, lengths / 1000])]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method. With no data, the prior predicts clean."""
    prior = -np.eye(features.shape[1])[0]
    weights = prior.copy()
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (labels - probs)) - _L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max() / 2)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
