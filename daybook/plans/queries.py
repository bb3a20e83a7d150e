"""Batch job entry points for an export folder. Each runs in a new folder and returns its result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.functions.times import ONE_DAY, day_range
from daybook.operators.frames import local_frame, stack_tables, union_all
from daybook.operators.joins import lookup
from daybook.plans.daily_run import run_days
from daybook.plans.database_extract import DatabaseExtract
from daybook.plans.log_extract import LogExtract
from daybook.sources.dataset import FIRST_RUN_DAY, LAST_EXPORTED_DAY, Dataset
from daybook.sources.logs import EVENT_FIELDS, EVENT_TABLES
from daybook.storage import Stage, materialize, new_temp_path
from daybook.warehouse.store import Warehouse
