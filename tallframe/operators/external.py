"""Pipe lines through an external command on the executors."""

from __future__ import annotations

import contextlib
import os
import shlex
import subprocess
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame

from tallframe.functions.scalars import ColumnOrName, as_column
from tallframe.operators.partitions import Batches

_READ_BYTES = 1 << 20


def pipe_lines(
    df: DataFrame,
    line: ColumnOrName,
    command: str | Sequence[str],
    environment: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pipe the non-null lines through ``command`` and return its stdout as column ``line``.

    Each partition starts one process, without a shell, using UTF-8 for I/O. A non-zero exit
    status fails the job. Tasks can be retried, so the command should have no side effects.
    """
    arguments = shlex.split(command) if isinstance(command, str) else list(command)
    extra_env = dict(environment or {})

    def pipe_partition(batches: Batches) -> Batches:
        process = subprocess.Popen(
            arguments,
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            env=os.environ | extra_env,
        )
        # Write stdin and read stdout concurrently to avoid a deadlock on a full pipe buffer.
        with process, ThreadPoolExecutor(1) as writer_pool:
            write_future = writer_pool.submit(_write_lines, batches, process.stdin)
            try:
                while raw_lines := process.stdout.readlines(_READ_BYTES):
                    lines = [text.removesuffix(b"\n") for text in raw_lines]
                    yield pa.record_batch({"line": pa.array(lines, pa.string())})
            except BaseException:
                process.kill()
                raise
            write_future.result()
        if process.returncode != 0:
            raise subprocess.CalledProcessError(process.returncode, arguments)

    lines = df.select(as_column(line).cast("string").alias("line")).dropna()
    return lines.mapInArrow(pipe_partition, "line string")


def _write_lines(batches: Batches, stream: IO[bytes]) -> None:
    # A command such as ``head`` may stop reading early; its exit status determines success.
    with contextlib.suppress(BrokenPipeError), stream:
        for batch in batches:
            stream.write("".join(f"{text}\n" for text in batch[0].to_pylist()).encode())
