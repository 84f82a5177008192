"""Embedding jobs. Each reads from a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from samefolk.functions.times import before
from samefolk.model import PROFILE_COLUMNS
from samefolk.sources.inputs import read_table, read_tables
from samefolk.sources.warehouse import Warehouse

MODEL_DIR_CONF_KEY = "spark.samefolk.sentenceModelFolder"
MODEL_DIMENSIONS_CONF_KEY = "spark.samefolk.sentenceModelDimensions"

log = logging.getLogger(__name__)
