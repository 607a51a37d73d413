"""The fields and types that the service sends in activity lists."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TYPES = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null", int: "integer", float: "double"}
FOUND = "field string, json_type string, elements long, first_requested_at timestamp, last_requested_at timestamp"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _fields(element: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    for key, value in element.items():
        yield prefix + key, TYPES[type(value)]
        if isinstance(value, dict):
            yield from _fields(value, f"{prefix}{key}.")


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple, list] = {}
        for at, payload in zip(batch["requested_at"].cast(pa.int64()).to_pylist(), batch["payload"].to_pylist()):
            try:
                elements = json.loads(payload, parse_constant=_no_constant)
            except ValueError:
                continue
            for element in elements if isinstance(elements, list) else ():
                for found in set(_fields(element)) if isinstance(element, dict) else ():
                    total = seen.setdefault(found, [0, at, at])
                    total[:] = total[0] + 1, min(total[1], at), max(total[2], at)
        rows = [(*found, *total) for found, total in seen.items()]
        types = pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((),) * 5, types)]
        time = batch.schema.field("requested_at").type
        yield pa.RecordBatch.from_arrays([*columns[:3], *(c.cast(time) for c in columns[3:])], [
            "field", "json_type", "elements", "first_requested_at", "last_requested_at"])


def fields_found(pages: DataFrame) -> DataFrame:
    """Per field and JSON type: the elements that hold it, and when it was first and last sent.

    Only answers with status 200 and a JSON array count. Nested keys are joined by dots.
    """
    answered = pages.where("status = 200 AND payload IS NOT NULL").select("requested_at", "payload")
    return merged_record(answered.mapInArrow(_found, FOUND))


def merged_record(found: DataFrame) -> DataFrame:
    """Records of different pages added up."""
    return found.groupBy("field", "json_type").agg(
        F.sum("elements").alias("elements"), F.min("first_requested_at").alias("first_requested_at"),
        F.max("last_requested_at").alias("last_requested_at"))


def with_merged_types(record: DataFrame) -> DataFrame:
    """The record with the type that fits all values of each field: numbers widen to double, all else to string."""
    kinds = F.array_sort(F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type"))).over(
        Window.partitionBy("field")))
    numbers = F.array(F.lit("double"), F.lit("integer"))
    merged = F.when(F.size(kinds) == 1, F.get(kinds, 0)).when(kinds == numbers, "double").otherwise("string")
    return record.withColumn("merged_type", merged)
