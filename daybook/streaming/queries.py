"""Streaming file ingestion of the daily extracts generated from a folder of exports."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.times import ONE_DAY
from daybook.operators.frames import stack_tables
from daybook.plans.database_extract import DatabaseExtract
from daybook.plans.log_extract import LogExtract
from daybook.sources.dataset import LAST_EXPORTED_DAY, Dataset
from daybook.sources.logs import EVENT_FIELDS
from daybook.storage import Stage, new_temp_path
from daybook.streaming.arrivals import FileLoader
from daybook.warehouse.facts import FACTS, Fact, StoredFact
from daybook.warehouse.store import Warehouse
from daybook.warehouse.views import read_stored_events
