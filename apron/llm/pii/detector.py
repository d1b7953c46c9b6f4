"""Train the PII candidate span classifier and apply it to a corpus without a shuffle."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64

from apron.llm.batches import to_byte_buffer, slice_batches
from apron.llm.pii.boosting import BoostedTrees, fit_calibration, fit_trees, logistic
from apron.llm.pii.features import describe
from apron.llm.pii.patterns import (
    BASE_FINDERS,
    CANDIDATE_FINDERS,
    KINDS,
    Span,
    run_finders,
)

_CANDIDATE_BATCH_SIZE = 20_000

_DETECTIONS_SQL_TYPE = (
    "array<struct<kind: string, start: int, end: int, base: boolean, chance: double>>"
)
_DETECTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "chance": pa.float64(),
        }
    )
)

_Detection = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class Detector:
    """Boosted trees with margin calibration parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def chances(self, features: np.ndarray) -> np.ndarray:
        return logistic(self.scale * self.trees.margins(features) + self.shift)


def fit_detector(
    labelled_df: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = 200_000,
) -> Detector:
    """Train a detector on ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a ground-truth span. The trees are trained on 75%
    of the texts. The rest are held out for calibration and to select each kind's threshold: the
    lowest probability, at least 0.5, at which precision reaches ``target_precision``.

    Args:
        max_candidates: Maximum number of candidates, sampled by hash. Only this sample is
            collected to the driver.
    """
    examples = labelled_df.select(
        "text", "spans", (xxhash64("text") % 4 == 0).alias("held_out")
    )
    candidates = examples.mapInArrow(
        _label_candidates,
        "kind string, features binary, label boolean, held_out boolean",
    )
    sample = (
        candidates.orderBy(xxhash64(*candidates.columns))
        .limit(max_candidates)
        .toArrow()
    )
    kinds, labels, held_out = (
        sample[name].to_numpy() for name in ("kind", "label", "held_out")
    )
    if held_out.all():
        raise ValueError("The labelled texts hold no candidates to learn from")
    features = _to_matrix(sample["features"].combine_chunks())

    trees = fit_trees(features[~held_out], labels[~held_out])
    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        trees.margins(features[held_out]),
    )
    scale, shift = fit_calibration(margins, labels)
    probs = logistic(scale * margins + shift)
    thresholds = {
        kind: _choose_threshold(
            probs[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return Detector(trees, scale, shift, thresholds)


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each full text, sorted by start, then kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    probability (``chance``). Strict pattern matches are flagged as ``base`` and always kept, even
    if they overlap. Candidates are added by descending probability, longest first on ties, and
    skipped if they are fully covered by base spans or overlap an already selected candidate.

    Null texts have no spans. Rows are processed independently, so null ids and duplicate rows need
    no special handling.
    """

    @arrow_udf(_DETECTIONS_SQL_TYPE)
    def detect_spans_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            spans_by_row = _detect_spans(texts, detector)
            yield pa.array(
                [spans_by_row.get(row, []) for row in range(len(texts))],
                _DETECTIONS_ARROW_TYPE,
            )

    return documents.withColumn("spans", detect_spans_udf("text"))


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without
    detections are unchanged.
    """

    @arrow_udf("string")
    def redact_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            redacted = [None] * len(texts)
            for row, spans in _detect_spans(texts, detector).items():
                redacted[row] = "".join(_redact_spans(texts[row].as_py(), spans))
            yield pa.array(redacted, pa.string())

    return documents.withColumn("text", coalesce(redact_udf("text"), "text"))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        true_spans = [
            {Span(**span) for span in spans or []}
            for spans in batch["spans"].to_pylist()
        ]
        for rows, spans, features in _iter_candidate_batches(batch["text"]):
            yield pa.record_batch(
                {
                    "kind": [span.kind for span in spans],
                    "features": features,
                    "label": [
                        span in true_spans[row] for row, span in zip(rows, spans)
                    ],
                    "held_out": batch["held_out"].take(list(rows)),
                }
            )


def _iter_candidate_batches(
    texts: pa.Array,
) -> Iterator[tuple[tuple[int, ...], tuple[Span, ...], pa.Array]]:
    """Yield the row indices, spans and features of all candidates in batches of bounded size."""
    candidates = run_finders(CANDIDATE_FINDERS, texts)
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        rows, source_texts, spans = zip(*batch)
        yield rows, spans, pa.array(map(describe, source_texts, spans), pa.binary())


def _to_matrix(features: pa.Array) -> np.ndarray:
    return to_byte_buffer(features)[0].reshape(len(features), -1)


def _choose_threshold(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= target_precision * len(accepted_labels):
            break
    return float(threshold)


def _detect_spans(texts: pa.Array, detector: Detector) -> dict[int, list[_Detection]]:
    """Return detections keyed by row index, omitting rows that have none."""
    base_spans = defaultdict(list)
    accepted = defaultdict(list)
    for row, _, span in run_finders(BASE_FINDERS, texts):
        base_spans[row].append(span)
    for rows, spans, features in _iter_candidate_batches(texts):
        for row, span, prob in zip(
            rows, spans, detector.chances(_to_matrix(features)).tolist()
        ):
            if prob >= detector.thresholds[span.kind]:
                accepted[row].append((prob, span))
    return {
        row: _select_detections(base_spans[row], accepted[row])
        for row in {*base_spans, *accepted}
    }


def _select_detections(
    base_spans: list[Span], accepted: list[tuple[float, Span]]
) -> list[_Detection]:
    length = max(span.end for span in [*base_spans, *(span for _, span in accepted)])
    base_mask = np.zeros(length, bool)
    selected_mask = np.zeros(length, bool)
    detections = [(*span, True, 1.0) for span in base_spans]
    for span in base_spans:
        base_mask[span.start : span.end] = True
    for prob, span in sorted(
        accepted, key=lambda x: (-x[0], x[1].start - x[1].end, x[1])
    ):
        span_slice = slice(span.start, span.end)
        if not base_mask[span_slice].all() and not selected_mask[span_slice].any():
            selected_mask[span_slice] = True
            detections.append((*span, False, prob))
    return sorted(detections, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _redact_spans(text: str, spans: list[_Detection]) -> Iterator[str]:
    offset = 0
    for kind, start, end, _, _ in spans:
        if start >= offset:
            yield f"{text[offset:start]}[{kind.upper()}]"
        offset = max(offset, end)
    yield text[offset:]
