"""Removal of word sequences that occurred earlier in the corpus, found with partitioned suffix trees.

Suffixes are split into groups by a prefix: the words of the trigger that they
share. A group that fits in memory gets a tree (sorted suffixes with the common
prefixes of neighbours), whose internal nodes at depth ``window`` or more are
the repeats. A prefix shared by too many variants is lengthened to the whole
window; such a group is a single deep node, of which Spark finds the earliest
suffix by aggregation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.common import rows
from tidemark.llm.repeats import Unit, covered, find_repeats, packed, unpacked, with_runs

_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary()), ("kept_sha256", pa.string())])


def drop_repeated_words(docs: DataFrame, window: int = 20, with_text: bool = True) -> DataFrame:
    """Remove every word covered by ``window`` words that also start earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words joined
    by one space; only ``with_text``) and ``kept_sha256`` for each row. Words
    are runs of bytes other than ASCII white space. "Earlier" is a smaller
    ``doc_id`` (NULL first) or an earlier place in the same text. NULL, empty
    and short texts lose nothing. Rows repeated with the same id and text count
    as one document; rows that only share an id are ordered by a hash of the
    text. Other columns are ignored, and an empty table gives an empty result.
    """
    unit = Unit(length=window, gram=max(1, window * 2 // 5), width=4)

    def finish(batches):
        for batch in batches:
            out = []
            for text, runs in zip(unpacked(batch), batch.column("runs").to_pylist(), strict=True):
                words = text.split()
                kept = words
                if runs:
                    gone = covered(unit, len(words), text, runs)
                    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                body = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), body if with_text else None, hashlib.sha256(body).hexdigest()))
            if out:
                yield rows(_OUT, batch.column("doc_id").to_pylist(), *zip(*out, strict=True))

    bodies = packed(docs)
    runs = find_repeats(docs, bodies, unit, keep_first=True)
    out = with_runs(bodies, runs).mapInArrow(finish, "doc_id long, n_words long, n_removed long, kept_text binary, kept_sha256 string")
    return out.withColumn("kept_text", out.kept_text.cast("string")) if with_text else out.drop("kept_text")
