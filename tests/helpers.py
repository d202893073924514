from pyspark.sql import functions as F

from groundwork.functions import geometry as G


def box(a, b, c, d):
    return f"POLYGON(({a} {b},{c} {b},{c} {d},{a} {d},{a} {b}))"


def frame(spark, rows, schema, wkt_cols):
    """DataFrame from rows whose geometry columns are given as WKT text."""
    df = spark.createDataFrame(rows, schema)
    for c in wkt_cols:
        df = df.withColumn(c, G.from_text(F.col(c)))
    return df
