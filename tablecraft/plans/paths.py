"""Jobs over nested path-network records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.nested import flatten_struct, keep_struct_fields
from tablecraft.tables import load


def drop_nested_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elevation struct of each record, whole and without one inner field.

    Only the fields kept are read from the files (nested schema pruning).
    """
    links = load(spark, data_dir, "path_links")
    elevation = keep_struct_fields(links, "pathLinkInfo", ["elevationGain"])
    return (links.select("FID", "CaptureID", elevation.alias("elevationGain"))
            .withColumn("elevationAgainstDirection",
                        F.col("elevationGain").dropFields("elevationGain.elevationInDirection")))


DROP_NESTED_PATH_SQL = """
SELECT FID, CaptureID,
       CASE WHEN pathLinkInfo IS NOT NULL
            THEN struct_pack(elevationGain := pathLinkInfo.elevationGain) END AS elevationGain,
       CASE WHEN pathLinkInfo IS NOT NULL
            THEN struct_pack(elevationGain := CASE WHEN pathLinkInfo.elevationGain IS NOT NULL
                 THEN struct_pack(elevationAgainstDirection :=
                                  pathLinkInfo.elevationGain.elevationAgainstDirection) END)
            END AS elevationAgainstDirection
FROM path_links
"""


def flatten_path_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nested leaf of the path records lifted to a column named after the leaf."""
    return flatten_struct(load(spark, data_dir, "path_links"))


FLATTEN_PATH_LINKS_SQL = """
SELECT FID, identifier, CaptureID, changeType_source, attribute1, Geometry, CaptureDate,
       pathLinkInfo.sourceFID, pathLinkInfo.formOfWay, pathLinkInfo.pathName,
       pathLinkInfo.alternateName, pathLinkInfo.captureSpecification,
       pathLinkInfo.heightingMethod, pathLinkInfo.surfaceType, pathLinkInfo.cycleFacility,
       pathLinkInfo.matchStatus, pathLinkInfo.startGradeSeparation,
       pathLinkInfo.endGradeSeparation, pathLinkInfo.startNode, pathLinkInfo.endNode,
       pathLinkInfo.fictitious, pathLinkInfo.formsPartOfPath, pathLinkInfo.formsPartOfStreet,
       pathLinkInfo.elevationGain.elevationInDirection,
       pathLinkInfo.elevationGain.elevationAgainstDirection
FROM path_links
"""
