"""The geometry adapter compiles however PySpark was imported."""
import os
import subprocess
import sys
from pathlib import Path

import pyspark

_SCRIPT = """
import sys
from pathlib import Path
import pyspark
assert "pyspark.zip" in pyspark.__file__, pyspark.__file__
from pyspark.sql import SparkSession
from groundwork.functions import geometry as G
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate())
spark.conf.set(G.JAR_SETTING, str(G.build_jar(spark, Path(sys.argv[1]))))
G.ensure_geometry_functions(spark)
row = spark.sql("select 'POLYGON((0 0,3 0,3 2,0 2,0 0))' t").select(G.area(G.from_text("t")))
print("AREA", row.first()[0])
"""


def test_compiles_when_pyspark_is_imported_from_its_zip(tmp_path):
    home = Path(pyspark.__file__).resolve().parent
    zips = [str(p) for p in (home / "python" / "lib").glob("*.zip")]
    root = str(Path(__file__).resolve().parent.parent)
    env = os.environ | {"SPARK_HOME": str(home), "PYTHONPATH": os.pathsep.join([*zips, root])}
    ran = subprocess.run([sys.executable, "-c", _SCRIPT, str(tmp_path)], env=env, cwd=tmp_path,
                         capture_output=True, text=True, timeout=300, check=False)
    assert "AREA 6.0" in ran.stdout, ran.stderr[-3000:]
