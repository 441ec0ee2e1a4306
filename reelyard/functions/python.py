"""Arrow UDF wrapper for the few Python helpers that have no JVM equivalent."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType, *cols: Column | str
) -> Column:
    """Apply ``func`` as a vectorized Arrow UDF, evaluating each row only once.

    Marking the UDF nondeterministic stops the optimizer from duplicating it into pushed-down
    filters, which would evaluate it up to three times.
    """
    return arrow_udf(func, return_type).asNondeterministic()(*cols)
