"""Words of many texts at once, as flat arrays that NumPy can work on.

Words are runs of characters other than the six ASCII white-space
characters.  Texts are taken in slices of bounded size, so a task's memory
does not grow with its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most 4,096 rows and about 1 MB in ``columns`` (else ``text``); a longer row comes alone."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in columns or ("text",))
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and (held + size > SLICE_BYTES or row - start == SLICE_ROWS):
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words start (one more entry than texts)."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    filled = pc.not_equal(flat, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), before[offsets - offsets[0]]


#: Common words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was "
    "we were which with you "
    "als am auch auf aus bei das dem den der des die ein eine einem einen einer es für ich im ist mit nach nicht sich sie sind so um "
    "und von war wie wir zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa "
    "se ses son sont sur un une vous "
    "al como con cuando del el ella era es esta este están ha hay las lo los más muy no para pero por se ser sin sobre su sus también "
    "una y ya".split())


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; equal words are hashed once."""
    coded = words.dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct whole numbers among ``values``, sorted; faster here than hashing them."""
    values = np.sort(values)
    return values[np.concatenate([np.ones(len(values[:1]), bool), values[1:] != values[:-1]])]


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` words in a row; windows that cross texts are the caller's to drop."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:k + n])
    return out
