"""Training jobs over the customers in a data directory. Models are saved to a new workspace."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from creditloom.preparation.classes import ClassCounts
from creditloom.preparation.matrix import LABEL, select_complete_rows
from creditloom.preparation.queries import model_matrix
from creditloom.preparation.splits import IS_TEST, IS_TRAIN, split_mart_by_time
from creditloom.session import create_small_df
from creditloom.sources.inputs import read_input
from creditloom.sources.workspace import Workspace
from creditloom.training.experiment import (
    COMPARISON_COLUMNS,
    TrainingRun,
    explain_sample,
)
from creditloom.warehouse.queries import mart_portfolio

SCORE_COLUMNS = ("customer_id", LABEL, "split", "probability", "predicted")
