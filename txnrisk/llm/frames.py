"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.llm.words import slices


def map_whole_rows(docs: DataFrame, work: Callable[[pa.Array], dict[str, pa.Array]], added: str = "", replaced: str = "",
                   keep: Column | None = None, with_text: bool = True) -> DataFrame:
    """Apply ``work`` to the texts of ``docs``, with all columns beside them, so that each text goes to Python once.

    ``work`` takes the texts of some rows and returns new columns by name:
    those of the DDL schema ``added``, appended, and those named in
    ``replaced``, which take the place of the column of that name, if there
    is one.  With ``keep``, a condition on the added columns, only the rows
    that meet it stay, and the added columns go.  ``with_text=False`` leaves
    the texts themselves out of the result.
    """
    names = docs.columns
    plain = docs.toDF(*(f"c{n}" for n in range(len(names))))
    new = docs.sparkSession.createDataFrame([], added).schema.fields if added else []
    text, places = names.index("text"), {name: names.index(name) for name in replaced.split() if name in names}
    stay = [n for n in range(len(names)) if with_text or n != text]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, f"c{text}"):
            found, columns = work(part.column(text)), list(part.columns)
            for name, place in places.items():
                columns[place] = found[name].cast(columns[place].type)
            yield pa.RecordBatch.from_arrays([*(columns[n] for n in stay), *(found[f.name] for f in new)],
                                             names=[*(f"c{n}" for n in stay), *(f.name for f in new)])

    out = plain.mapInArrow(rows, StructType([plain.schema[n] for n in stay] + new))
    if keep is not None:
        out, new = out.where(keep).drop(*(f.name for f in new)), []
    return out.toDF(*(names[n] for n in stay), *(f.name for f in new))


def sum_arrays(rows: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``work``, an array of ``size`` numbers of type ``kind``, over all batches of ``rows``.

    Each partition adds up its own batches; the partitions' arrays are then
    added in steps, so no task and not the driver takes more than a few dozen or, on
    very large inputs, a few hundred of them.
    """
    schema = pa.schema([("part", pa.int64()), ("total", pa.binary())])

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            total += work(batch)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "total": [total.tobytes()]}, schema)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, kind) for x in table.column("total").to_pylist())
        return pa.table({"part": table.column("part")[:1], "total": [total.tobytes()]}, schema)

    sums = rows.mapInArrow(partial, "part long, total binary")
    for groups in (1024, 32):
        sums = sums.withColumn("part", F.col("part") % groups).groupBy("part").applyInArrow(add, "part long, total binary")
    return sum((np.frombuffer(r.total, kind) for r in sums.orderBy("part").collect()), np.zeros(size, kind))
