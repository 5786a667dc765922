"""Where a series of values moves to a new level.

A series is cut so that the squared distances of all values from their segment's mean, plus a
penalty for every segment, are smallest. The penalty follows from the series itself: from its length
and from how much neighbouring values differ. The search goes through the series once. For every mean that
the open segment may end up with it keeps the one start that is cheapest for it; these are few, however
long the segments get.
"""

from __future__ import annotations

from math import inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SEGMENT = {"segment": pa.int32(), "start_ts": pa.timestamp("us"), "end_ts": pa.timestamp("us"),
            "n_readings": pa.int64(), "mean_value": pa.float64()}

#: Values turned into Python numbers at a time.
_STRETCH = 100_000
#: A surcharge on every segment, far below what counts as a difference, so that of equal cuts the one
#: with the fewest segments wins.
_FEWER = 1 + 1e-10


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the best cut's segments start. Among cuts of equal cost that with the fewest wins."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    if noise == 0:
        return [0]
    sums = np.cumsum((values - values.mean()) / np.sqrt(noise))
    penalty = 2 * np.log(n).item() * _FEWER
    came = np.zeros(n + 1, np.int64)
    # Each piece is a range of means with its cheapest start: low, high, start, the cost of the best cut
    # before the start and the sum of the values before it. Costs leave out the values' own squares.
    pieces = [(-inf, inf, 0, 0.0, 0.0)]
    end = 0
    for at in range(0, n, _STRETCH):
        for total in sums[at:at + _STRETCH].tolist():
            end += 1
            costs = [cost - (total - before) ** 2 / (end - start) for _, _, start, cost, before in pieces]
            least = min(costs)
            slack = least + 1e-12 * (1 + abs(least))
            came[end] = min([piece[2] for piece, cost in zip(pieces, costs) if cost <= slack])
            cut = least + penalty
            # A start keeps the means for which going on is cheaper than cutting here.
            kept, edge = [], -inf
            for (low, high, start, cost, before), here in zip(pieces, costs):
                if here < cut:
                    length = end - start
                    mean, reach = (total - before) / length, sqrt((cut - here) / length)
                    low, high = max(low, mean - reach), min(high, mean + reach)
                    if low < high:
                        if edge < low:
                            kept.append((edge, low, end, cut, total))
                        kept.append((low, high, start, cost, before))
                        edge = high
            if edge < inf:
                kept.append((edge, inf, end, cut, total))
            pieces = kept
    found, end = [], n
    while end:
        end = int(came[end])
        found.append(end)
    return found[::-1]


def _series(batches):
    """Each series of rows sorted by patient and concept: both keys, its times and its values. A series
    may go on over several batches."""
    key, parts = None, []
    for batch in batches:
        patients, concepts = (batch.column(c).dictionary_encode("encode") for c in ("subject_id", "concept"))
        names = [column.dictionary.to_pylist() for column in (patients, concepts)]
        patients, concepts = (column.indices.to_numpy() for column in (patients, concepts))
        times, values = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("charttime", "valuenum"))
        changes = np.flatnonzero((np.diff(patients) != 0) | (np.diff(concepts) != 0)) + 1
        for first, last in zip([0, *changes.tolist()], [*changes.tolist(), len(patients)]):
            if first == last:
                continue
            found = names[0][patients[first]], names[1][concepts[first]]
            if found != key:
                if parts:
                    yield *key, *map(np.concatenate, zip(*parts))
                key, parts = found, []
            parts.append((times[first:last], values[first:last]))
    if parts:
        yield *key, *map(np.concatenate, zip(*parts))


def levels(readings: DataFrame) -> DataFrame:
    """The segments of each patient's and concept's series: subject_id, concept, segment (from 0),
    start_ts, end_ts, n_readings and mean_value.

    ``readings`` has subject_id, concept, charttime and valuenum, all finite. A series is ordered by
    time, then value. It is searched in one task, which takes about 40 bytes a reading and time in
    proportion to its length."""
    keys = ["subject_id", "concept"]
    series = readings.select(*keys, "charttime", "valuenum").repartition(*keys).sortWithinPartitions(*keys, "charttime", "valuenum")

    def rows(found):
        patients, concepts, counts, columns = zip(*found)
        owner = np.repeat(np.arange(len(counts)), counts)
        made = {name: pa.array(np.concatenate(c)).cast(kind) for (name, kind), c in zip(_SEGMENT.items(), zip(*columns))}
        return pa.RecordBatch.from_pydict({"subject_id": pa.array(patients, pa.int64()).take(pa.array(owner)),
                                           "concept": pa.array(concepts, pa.string()).take(pa.array(owner)), **made})

    def run(batches):
        found = []
        for patient, concept, times, values in _series(batches):
            starts = np.array(segment_starts(values))
            stops = np.append(starts[1:], len(values))
            found.append((patient, concept, len(starts), (
                np.arange(len(starts)), times[starts], times[stops - 1], stops - starts,
                np.add.reduceat(values, starts) / (stops - starts))))
            if len(found) == 1000:
                yield rows(found)
                found = []
        if found:
            yield rows(found)

    return series.mapInArrow(run, "subject_id long, concept string, segment int, start_ts timestamp_ntz, "
                                  "end_ts timestamp_ntz, n_readings long, mean_value double")
