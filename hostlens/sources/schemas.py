"""Declared schemas of the inputs.

Reading with a declared schema means wider real inputs are pruned on read and
schema drift fails loudly instead of being inferred.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


CIPHERS = ArrayType(StringType(), True)

SERVICE = _struct(
    ("port", LongType()),
    ("service_name", StringType()),
    ("tls", _struct(("version_selected", StringType()))),
    ("smb", _struct(("smbv1_support", BooleanType()),
                    ("smb_version", _struct(("major", LongType()), ("minor", LongType()))))),
    ("ssh", _struct(("kex_init_message", _struct(("client_to_server_ciphers", CIPHERS),
                                                 ("server_to_client_ciphers", CIPHERS))))),
)

HOST = _struct(
    ("host_identifier", _struct(("ipv4", StringType()))),
    ("location", _struct(("continent", StringType()), ("country", StringType()),
                         ("country_code", StringType()))),
    ("autonomous_system", _struct(("asn", LongType()), ("name", StringType()))),
    ("operating_system", _struct(("vendor", StringType()), ("product", StringType()),
                                 ("uniform_resource_identifier", StringType()))),
    ("ports_list", ArrayType(LongType(), True)),
    ("services", ArrayType(SERVICE, True)),
    ("last_updated_at", TimestampType()),
)

CPE_MATCH = _struct(
    ("vulnerable", BooleanType()),
    ("cpe23Uri", StringType()),
    ("versionStartIncluding", StringType()),
    ("versionEndExcluding", StringType()),
)

CHILD_NODE = _struct(("operator", StringType()), ("cpe_match", ArrayType(CPE_MATCH, True)))

NODE = _struct(
    ("operator", StringType()),
    ("cpe_match", ArrayType(CPE_MATCH, True)),
    ("children", ArrayType(CHILD_NODE, True)),
)

ADVISORY = _struct(
    ("cve", _struct(("data_type", StringType()),
                    ("CVE_data_meta", _struct(("ID", StringType()), ("ASSIGNER", StringType()))))),
    ("configurations", _struct(("CVE_data_version", StringType()), ("nodes", ArrayType(NODE, True)))),
    ("publishedDate", StringType()),
    ("lastModifiedDate", StringType()),
    ("feed_year", LongType()),
)

# A yearly feed document: one JSON object whose CVE_Items array holds advisory rows.
FEED_DOCUMENT = _struct(
    ("CVE_data_type", StringType()),
    ("CVE_data_format", StringType()),
    ("CVE_data_numberOfCVEs", StringType()),
    ("CVE_Items", ArrayType(_struct(*[(f.name, f.dataType) for f in ADVISORY.fields
                                      if f.name != "feed_year"]), True)),
)

ADVISORY_SCORES = _struct(("cve_id", StringType()), ("assessor", StringType()), ("base_score", DoubleType()))

COUNTRIES = _struct(("country_code", StringType()), ("country_name", StringType()),
                    ("continent", StringType()))

PORT_REGISTRY = _struct(("service_name", StringType()), ("port", LongType()), ("position", LongType()))

WEALTH = _struct(("location", StringType()), ("adults", StringType()), ("median_wealth", StringType()),
                 ("mean_wealth", StringType()), ("gini_pct", DoubleType()))

RURALITY = _struct(("feature_id", LongType()), ("iso_a2", StringType()), ("admin_name", StringType()),
                   ("yr_2021", StringType()), ("yr_2022", StringType()), ("yr_2023", StringType()))

REGION_SHAPES = _struct(("shape_id", LongType()), ("iso_a2_eh", StringType()), ("admin", StringType()),
                        ("continent", StringType()), ("part_index", LongType()), ("pop_est", DoubleType()),
                        ("geometry", BinaryType()))

TABLE_SCHEMAS = {
    "hosts": HOST,
    "advisories": ADVISORY,
    "advisory_scores": ADVISORY_SCORES,
    "countries": COUNTRIES,
    "port_registry": PORT_REGISTRY,
    "wealth": WEALTH,
    "rurality": RURALITY,
    "region_shapes": REGION_SHAPES,
}
