"""Toxicity model components, fitted to counts pre-aggregated in Spark."""

import itertools
import math
import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from meterline.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments

STEM_LETTERS = (5, 6, 7, 8)

_TOKEN = re.compile(r"\w+")
_MIN_DRIFT = 0.005
_NEWTON_ITERATIONS = 50
_CONCLUSIVE_EVIDENCE = 30.0

# Maps each token or stem to its [clean, toxic] counts.
Counts = Mapping[str, np.ndarray]


def tokenize(text: str) -> list[str]:
    """Split ``text`` into lowercase runs of word characters."""
    return list(map(str.lower, _TOKEN.findall(text)))


def _select_toxic_terms(
    term_counts: Counts, totals: np.ndarray, prior: float, min_log_odds: float
) -> dict[str, float]:
    """Return the log-odds of the terms that indicate toxic text.

    A term must reach ``min_log_odds``, and its likelihood ratio against the neutral hypothesis must
    exceed the number of terms tested, so that almost none are selected by chance.
    """
    counts = np.reshape(list(term_counts.values()), (-1, 2))
    class_shares = (totals + 1) / (totals + 1).sum()
    log_clean, log_toxic = np.log(counts / class_shares + prior).T
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_shares
    log_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    log_odds = log_toxic - log_clean
    is_toxic = (log_odds >= min_log_odds) & (log_ratio > math.log(len(term_counts) + 1))
    return dict(itertools.compress(zip(term_counts, log_odds.tolist()), is_toxic))


class Lexicon(NamedTuple):
    """Log-odds for toxic tokens and stems, with a negative default for all other tokens.

    A token's stems are its proper prefixes with lengths in ``STEM_LETTERS``. They pool the
    inflected forms of an insult, each of which may be too rare to be learned by itself.
    """

    log_odds: dict[str, float]
    stem_log_odds: dict[str, float]
    ordinary: float

    @classmethod
    def fit(
        cls, token_counts: Counts, totals: np.ndarray, prior: float, min_log_odds: float
    ) -> "Lexicon":
        """Fit from the counts of frequent tokens and the per-class ``totals`` of all tokens."""
        log_odds = _select_toxic_terms(token_counts, totals, prior, min_log_odds)
        clean_rest, toxic_rest = np.log(
            1 - sum(map(token_counts.get, log_odds)) / (totals + 1)
        )
        return cls(log_odds, {}, min(float(toxic_rest - clean_rest), -_MIN_DRIFT))

    def with_stems(
        self,
        token_counts: Counts,
        stem_counts: Counts,
        totals: np.ndarray,
        prior: float,
        min_log_odds: float,
    ) -> "Lexicon":
        """Fit stems on out-of-lexicon tokens only, so "worthless" does not penalize "worthy"."""
        residual_counts = dict(stem_counts)
        for token, length in itertools.product(self.log_odds, STEM_LETTERS):
            if len(token) > length:
                residual_counts[token[:length]] = (
                    residual_counts[token[:length]] - token_counts[token]
                )
        return self._replace(
            stem_log_odds=_select_toxic_terms(
                residual_counts, totals, prior, min_log_odds
            )
        )

    def _marked(self, tokens: set[str]) -> dict[str, float]:
        """Look up log-odds for ``tokens`` by exact match, falling back to the longest stem."""
        stems = self.stem_log_odds
        stem_matches = {
            token: stems[stem]
            for length in (STEM_LETTERS if stems else ())
            for token in tokens
            if len(token) > length and (stem := token[:length]) in stems
        }
        return stem_matches | {
            token: self.log_odds[token] for token in self.log_odds.keys() & tokens
        }

    def segments(self, tokens: list[str]) -> list[Segment]:
        """Return the maximal-scoring segments of a text's ``tokens``."""
        if not (token_scores := self._marked(set(tokens))):
            return []
        return find_maximal_segments(
            token_scores.get(token, self.ordinary) for token in tokens
        )


def _dampen_evidence(evidence: float | np.ndarray) -> float | np.ndarray:
    """Log-compress large evidence so no single text dominates a fit. Small values barely change."""
    return _CONCLUSIVE_EVIDENCE * np.log1p(evidence / _CONCLUSIVE_EVIDENCE)


class Calibration(NamedTuple):
    """Converts a text's segment scores to evidence, and evidence to a probability."""

    law: ExtremeValueLaw
    max_expected: float
    intercept: float = 0.0
    slope: float = 1.0

    def evidence(self, score: float, num_tokens: int) -> float:
        """Return a segment's surprise given the text length, or zero if it is not significant."""
        surprise = self.law.surprise(score, num_tokens)
        return surprise if surprise > max(0.0, -math.log(self.max_expected)) else 0.0

    def probability(self, evidence: float) -> float:
        """Return the probability that a text is toxic given its total ``evidence``."""
        return (
            1
            + math.tanh((self.intercept + self.slope * _dampen_evidence(evidence)) / 2)
        ) / 2

    def with_curve_through(self, histogram: np.ndarray) -> "Calibration":
        """Fit non-decreasing Platt scaling to rows of (evidence, clean count, toxic count).

        One clean text with zero evidence is added so that a model with no examples flags nothing.
        """
        evidence, clean, toxic = np.vstack([histogram, [0, 1, 0]]).T
        totals = clean + toxic
        targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + clean / (
            clean.sum() + 2
        )
        design = np.column_stack([np.ones(len(totals)), _dampen_evidence(evidence)])
        ridge, coefs = np.diag([0, 1e-3]), np.zeros(2)
        for _ in range(_NEWTON_ITERATIONS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = design.T * (totals * probs * (1 - probs)) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (targets - totals * probs) - ridge @ coefs
            )
            coefs += step / max(1.0, np.abs(step).max())
        if coefs[1] < 0:
            return self._replace(
                intercept=math.log(targets.sum() / (totals - targets).sum()), slope=0.0
            )
        return self._replace(intercept=float(coefs[0]), slope=float(coefs[1]))


class ToxicityModel(NamedTuple):
    """A fitted lexicon with its calibration."""

    lexicon: Lexicon
    calibration: Calibration

    def judge(self, text: str) -> dict:
        """Return the text's score, evidence and significant passages with code point offsets."""
        tokens = tokenize(text)
        segments = self.lexicon.segments(tokens)
        spans = [match.span() for match in _TOKEN.finditer(text)] if segments else []
        total_evidence, passages = 0.0, []
        for start, end, log_odds in segments:
            if evidence := self.calibration.evidence(log_odds, len(tokens)):
                total_evidence += evidence
                passages.append(
                    {
                        "start": spans[start][0],
                        "end": spans[end - 1][1],
                        "log_odds": log_odds,
                        "p_value": -math.expm1(-math.exp(-evidence)),
                    }
                )
        score = self.calibration.probability(total_evidence)
        return {"score": score, "evidence": total_evidence, "passages": passages}
