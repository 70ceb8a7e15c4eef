"""Order reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from skyledger.sources.inputs import read_input
