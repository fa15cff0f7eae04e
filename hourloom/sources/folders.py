"""Moving files between folders that Spark reads."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import SparkSession

#: Files moved by one call, and calls under way at a time.
FILES_A_CALL, AT_ONCE = 1000, 8
#: Signs that stand for other names in a path given to ``hadoop fs``.
GLOB_SIGNS = re.compile(r"[\\\[\]{}*?,]")


class Folder:
    """A folder of any storage that the session's Hadoop settings reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(self._conf)

    def holds(self, suffix: str) -> bool:
        """Whether a file directly in the folder has a name that ends so."""
        if not self._fs.exists(self._Path(self.path)):
            return False
        files = self._fs.listStatusIterator(self._Path(self.path))
        while files.hasNext():
            status = files.next()
            if status.isFile() and status.getPath().getName().endswith(suffix):
                return True
        return False

    def move(self, names: Iterable[str], target: str) -> None:
        """Move files to another folder of the same storage. A name that is
        taken there gets a random part, so that nothing is written over."""
        self._fs.mkdirs(self._Path(target))
        calls = batched(names, FILES_A_CALL)
        with ThreadPoolExecutor(AT_ONCE) as pool:
            for some in batched(calls, AT_ONCE):
                list(pool.map(lambda files: self._move_together(files, target), some))

    def _move_together(self, names: tuple[str, ...], target: str) -> None:
        """Move files as ``hadoop fs -mv`` does, which leaves those whose name is
        taken; these follow one by one."""
        paths = [GLOB_SIGNS.sub(r"\\\g<0>", p) for p in [*(f"{self.path}/{n}" for n in names), target]]
        arguments = self._jvm.java.util.regex.Pattern.compile("\0").split("\0".join(["-mv", *paths]))
        shell = self._jvm.org.apache.hadoop.fs.FsShell(self._jvm.org.apache.hadoop.conf.Configuration(self._conf))
        if shell.run(arguments) != 0:
            for name in names:
                self._move_one(name, target)

    def _move_one(self, name: str, target: str) -> None:
        source = self._Path(self._Path(self.path), name)
        if not self._fs.exists(source):
            return  # moved already
        place = self._Path(self._Path(target), name)
        if self._fs.exists(place):
            place = self._Path(self._Path(target), f"{uuid.uuid4().hex[:8]}-{name}")
        if not self._fs.rename(source, place):
            raise OSError(f"{source} could not be moved to {place}")
