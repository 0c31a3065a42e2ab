"""Removal of byte strings that occur more than once, found by sorting the text around hash triggers.

Equal strings of ``window`` bytes share a trigger, the least hash in them. The
different pieces of text around one trigger are sorted to its right and to its
left, and those that agree on ``window`` bytes in all are repeats. No suffix
array of the whole corpus is built; ``repeats`` describes the search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.common import rows
from tidemark.llm.repeats import Unit, covered, find_repeats, packed, unpacked, with_runs

_OUT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary()), ("kept_sha256", pa.string())]
)


def drop_repeated_bytes(docs: DataFrame, window: int = 200, with_text: bool = True) -> DataFrame:
    """Remove every byte covered by ``window`` bytes that also start anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (removed runs as
    [start, end) pairs), ``kept`` (the bytes left; only ``with_text``, and
    possibly cut inside a character) and ``kept_sha256`` for each row. Matches
    never cross texts but may overlap. NULL is an empty text. Repeated rows are
    copies of each other like any other pair. Other columns are ignored, and an
    empty table gives an empty result.
    """
    unit = Unit(length=window, gram=max(1, window * 4 // 25), width=1)

    def finish(batches):
        for batch in batches:
            out = []
            for text, runs in zip(unpacked(batch), batch.column("runs").to_pylist(), strict=True):
                spans, kept = [], text
                if runs:
                    gone = covered(unit, len(text), text, runs)
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    spans = edges.reshape(-1, 2).tolist()
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), len(text) - len(kept), spans, kept if with_text else None, hashlib.sha256(kept).hexdigest()))
            if out:
                yield rows(_OUT, batch.column("doc_id").to_pylist(), *zip(*out, strict=True))

    bodies = packed(docs)
    runs = find_repeats(docs, bodies, unit, keep_first=False)
    out = with_runs(bodies, runs).mapInArrow(finish, "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary, kept_sha256 string")
    return out if with_text else out.drop("kept")
