"""End-to-end jobs, each reading from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from samefolk.ingest import lines
from samefolk.model import PROFILE_COLUMNS
from samefolk.profiles.nesting import find_hot_accounts
from samefolk.sources.inputs import read_repartitioned, read_tables
from samefolk.sources.warehouse import Warehouse, get_job_folder

_DETAIL_COLUMNS = ("platform_records", "winner_ids", "post_count")
