"""Schemas, keys and declared widths of the raw and published tables."""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = T.StructType([T.StructField("label", T.StringType())])
SKILL_LIST = T.StructType([T.StructField("skills", T.ArrayType(LABEL))])

# One search hit in the service's nested form.  Only these fields are read;
# unknown keys in raw JSON are ignored and missing ones come back as null.
HIT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("employer", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField(
            "workplace_address",
            T.StructType(
                [
                    T.StructField("municipality", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("country", T.StringType()),
                ]
            ),
        ),
        T.StructField("occupation", LABEL),
        T.StructField("publication_date", T.StringType()),
        T.StructField("application_deadline", T.StringType()),
        T.StructField("description", T.StructType([T.StructField("text", T.StringType())])),
        T.StructField("employment_type", LABEL),
        T.StructField("working_hours_type", LABEL),
        T.StructField("salary_type", LABEL),
        T.StructField("webpage_url", T.StringType()),
        T.StructField("must_have", SKILL_LIST),
        T.StructField("nice_to_have", SKILL_LIST),
    ]
)

# A search response as the service returns it (only `hits` is used).
RESPONSE = T.StructType([T.StructField("hits", T.ArrayType(HIT))])

# search_pages: one row per landed response.
SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("hits", T.ArrayType(HIT)),
    ]
)

# The fourteen ad columns, in published order, with the raw path each comes from.
AD_FIELDS = [
    ("title", "headline"),
    ("employer_name", "employer.name"),
    ("city", "workplace_address.municipality"),
    ("region", "workplace_address.region"),
    ("country", "workplace_address.country"),
    ("occupation", "occupation.label"),
    ("publication_date", "publication_date"),
    ("application_deadline", "application_deadline"),
    ("description", "description.text"),
    ("employment_type", "employment_type.label"),
    ("working_hours_type", "working_hours_type.label"),
    ("salary_type", "salary_type.label"),
    ("webpage_url", "webpage_url"),
]
AD_COLUMNS = ["job_id"] + [name for name, _ in AD_FIELDS]
AD_CONTENT_COLUMNS = [name for name, _ in AD_FIELDS]
DATE_COLUMNS = ["publication_date", "application_deadline"]

JOB_ADS = T.StructType(
    [T.StructField("job_id", T.LongType())]
    + [
        T.StructField(name, T.TimestampNTZType() if name in DATE_COLUMNS else T.StringType())
        for name, _ in AD_FIELDS
    ]
)

SKILLS = T.StructType(
    [T.StructField("skill_id", T.LongType()), T.StructField("skill_name", T.StringType())]
)

JOB_AD_SKILLS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("skill_id", T.LongType()),
        T.StructField("skill_name", T.StringType()),
        T.StructField("skill_type", T.StringType()),
    ]
)

PUBLISHED_SCHEMAS = {"job_ads": JOB_ADS, "skills": SKILLS, "job_ad_skills": JOB_AD_SKILLS}

# Primary keys the storage does not enforce.
PRIMARY_KEYS = {
    "job_ads": ["job_id"],
    "skills": ["skill_id"],
    "job_ad_skills": ["job_id", "skill_id", "skill_type"],
}

# Columns the schema declares NOT NULL, per table.
REQUIRED_COLUMNS = [
    ("job_ads", "job_id"),
    ("skills", "skill_id"),
    ("skills", "skill_name"),
    ("job_ad_skills", "job_id"),
    ("job_ad_skills", "skill_id"),
    ("job_ad_skills", "skill_type"),
]

# Declared text widths in UTF-16 code units (NVARCHAR(n)); description is unlimited.
TEXT_WIDTHS = [
    ("job_ads", "title", 500),
    ("job_ads", "employer_name", 500),
    ("job_ads", "city", 200),
    ("job_ads", "region", 200),
    ("job_ads", "country", 100),
    ("job_ads", "occupation", 300),
    ("job_ads", "employment_type", 300),
    ("job_ads", "working_hours_type", 200),
    ("job_ads", "salary_type", 300),
    ("job_ads", "webpage_url", 1000),
    ("skills", "skill_name", 500),
    ("job_ad_skills", "skill_name", 500),
    ("job_ad_skills", "skill_type", 100),
]

MUST_HAVE = "must_have"
NICE_TO_HAVE = "nice_to_have"
SKILL_TYPES = [MUST_HAVE, NICE_TO_HAVE]
