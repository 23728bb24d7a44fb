"""Build single-file documents of any size in parallel and publish them together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from citytide.functions.jsontext import JsonEnvelope
from citytide.sources.files import FileSystem


class Publication:
    """Context manager that stages documents and publishes them to ``out_dir`` only once all are built.

    On normal exit, the staged documents are renamed over the previous versions; on error, ``out_dir`` is left
    unchanged. If a run is killed between two renames, rerun it to recover.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._files = FileSystem(spark, out_dir)
        self._out_dir = out_dir
        self._staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
        self._built: dict[str, str] = {}

    def __enter__(self) -> Publication:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                for file_name, staged_path in self._built.items():
                    self._files.move_into_place(
                        staged_path, f"{self._out_dir}/{file_name}"
                    )
        finally:
            self._files.remove_own(self._staging)

    def add(self, file_name: str, envelope: JsonEnvelope, items: DataFrame) -> int:
        """Stage a document from a sorted, single-column DataFrame of JSON items and return its size in bytes.

        Each task writes its items to a comma-separated part file. The parts are then concatenated in order on the
        file system, so no process holds the whole document in memory. Every item must end in a closing brace.
        """
        fs = self._files
        staging_dir = f"{self._staging}/{file_name}"
        # Spark ends every row with a separator, so strip each item's closing brace and write it back as lineSep.
        comma_sql = f"IF(monotonically_increasing_id() & {2**33 - 1} = 0, '', ',')"
        df = items.toDF("item").selectExpr(
            f"concat({comma_sql}, left(item, length(item) - 1))"
        )
        df.write.option("maxRecordsPerFile", 0).text(
            staging_dir, compression="none", lineSep="}"
        )
        part_names = [
            name
            for name in fs.names(staging_dir)
            if name.startswith("part-") and fs.size(f"{staging_dir}/{name}")
        ]
        part_paths = [
            f"{staging_dir}/{name}"
            for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
        ]

        def write_fragment(name: str, text: str) -> str:
            fs.write_text(f"{staging_dir}/{name}", text)
            return f"{staging_dir}/{name}"

        fragment_paths = [write_fragment("head", envelope.opening), *part_paths[:1]]
        for index, part_path in enumerate(part_paths[1:]):
            fragment_paths += [write_fragment(f"comma-{index}", ","), part_path]
        document_path = f"{staging_dir}/document"
        fs.concatenate(
            [*fragment_paths, write_fragment("tail", envelope.closing + "\n")],
            document_path,
        )
        self._built[file_name] = document_path
        return fs.size(document_path)
