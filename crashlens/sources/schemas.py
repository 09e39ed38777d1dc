"""Declared schemas of the seven crash extracts.

Every column is nullable and no key is unique: a record re-sent in a later
extract appears again as an exact copy.  Unit casualty counts arrive as text
and are parsed by the analyses that need numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRASHES = _schema(
    ("CRASH_ID", _L),
    ("CRASH_TS", _TS),
    ("RPT_RECEIVED_TS", _TS),
    ("LAST_UPDT_TS", _TS),
    ("CRASH_SEV_ID", _S),
    ("CNTY_NAME", _S),
    ("CITY_NAME", _S),
    ("RPT_STREET_NAME", _S),
    ("CRASH_SPEED_LIMIT", _I),
    ("LATITUDE", _D),
    ("LONGITUDE", _D),
    ("WTHR_COND_ID", _S),
    ("LIGHT_COND_ID", _S),
    ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
    ("INVESTIGATOR_NARRATIVE", _S),
)

UNITS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("UNIT_DESC_ID", _S),
    ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S),
    ("VEH_LIC_STATE_ID", _S),
    ("VIN", _S),
    ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S),
    ("VEH_MAKE_ID", _S),
    ("VEH_MOD_ID", _S),
    ("VEH_BODY_STYL_ID", _S),
    ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S),
    ("CONTRIB_FACTR_1_ID", _S),
    ("TOT_INJRY_CNT", _S),
    ("DEATH_CNT", _S),
)

PERSONS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("PRSN_TYPE_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S),
    ("PRSN_AGE", _I),
    ("PRSN_ETHNICITY_ID", _S),
    ("PRSN_GNDR_ID", _S),
    ("PRSN_AIRBAG_ID", _S),
    ("PRSN_HELMET_ID", _S),
    ("PRSN_ALC_RSLT_ID", _S),
    ("DEATH_CNT", _I),
    ("TOT_INJRY_CNT", _I),
    ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_ZIP", _S),
)

CHARGES = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("CHARGE", _S),
    ("CITATION_NBR", _S),
)

DAMAGES = _schema(
    ("CRASH_ID", _L),
    ("DAMAGED_PROPERTY", _S),
)

ENDORSEMENTS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("DRVR_LIC_ENDORS_ID", _S),
)

RESTRICTIONS = _schema(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("DRVR_LIC_RESTRIC_ID", _S),
)

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "crashes": CRASHES,
    "units": UNITS,
    "persons": PERSONS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
}

EXTRACT_NAMES: tuple[str, ...] = tuple(EXTRACT_SCHEMAS)
