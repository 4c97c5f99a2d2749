"""Resolve a crawl's not-modified revisit records to the responses they refer to.

When a crawler receives "304 Not Modified", it archives a revisit record without a payload. The
payload is taken from the latest earlier full response for the URL, provided that their validators
match, and the headers are updated as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.llm.frames import store, materialize_with_cleanup
from patronscope.operators.joins import skew_join
from patronscope.operators.ordering import RangeBuckets

RESOLVED = "resolved"
MISSING_URL_OR_DATE = "no_url_or_date"
NO_RESPONSE = "no_earlier_response"
VALIDATOR_MISMATCH = "validator_mismatch"
NO_VALIDATOR = "no_validator"

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_URL_PATTERN = (
    r"\A\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
)
_DEFAULT_PORT_PATTERN = r"\A(http://.*):80\z|\A(https://.*):443\z"

# Headers that a 304 must not update: hop-by-hop headers and those that describe the payload.
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def canonical_url(url: Column) -> Column:
    """Normalise a URL, returning null if it has no scheme and host.

    Lower-cases scheme and host, drops credentials, a default port, the fragment and ``utm_``
    parameters, sorts the other parameters, and writes an empty path as ``/``.
    """
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    query_params = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")
    )
    base_url = F.concat(origin, F.lit("/"), F.substr(path, F.lit(2)))
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(scheme != "", F.concat_ws("?", base_url, query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``parse_records``.

    Each row has ``record_id``, ``target_uri``, ``canonical_url``, ``warc_date`` and ``outcome``. If
    the outcome is ``resolved``, ``refers_to`` and ``refers_to_date`` identify the response, and
    ``payload`` and ``http_headers`` hold its payload and updated headers; otherwise all four are null.

    A full response has status 200 and is not truncated. It must be strictly earlier than the
    revisit, and timestamp ties go to the greatest record id. If its validators differ from the
    revisit's, there is no fallback to an older response, because the archive missed a change to the
    page. Duplicate revisits each produce a row, while duplicate responses count once. A null payload
    is treated as empty. Payloads are excluded from the as-of join, and each distinct payload is
    shuffled once.
    """
    is_full_response = (
        (F.col("warc_type") == "response")
        & (F.col("http_status") == 200)
        & F.isnull("truncated")
    )
    is_not_modified = F.coalesce(
        F.col("profile").contains(_NOT_MODIFIED_PROFILE), F.col("http_status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & is_not_modified
    payload = F.coalesce("payload", F.lit(b""))
    captures = records.filter(is_full_response | is_revisit).select(
        "record_id",
        "target_uri",
        "warc_date",
        F.coalesce("http_headers", F.array()).alias("http_headers"),
        is_full_response.alias("is_response"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )

    classified = materialize_with_cleanup(
        records.sparkSession,
        lambda: _classify_revisits(_as_of_join_responses(captures.drop("payload"))),
    )
    resolved = classified.filter(F.col("outcome") == RESOLVED)
    payloads = captures.filter("is_response").select("digest", "payload")
    digest_counts = store(resolved.groupBy("digest").agg(F.count("*").alias("n_rows")))
    return (
        skew_join(
            resolved, payloads, digest_counts, spread_by="record_id", one_per_key=True
        )
        .unionByName(
            classified.filter(F.col("outcome") != RESOLVED), allowMissingColumns=True
        )
        .drop("digest")
    )


def _as_of_join_responses(captures: DataFrame) -> DataFrame:
    """Return each revisit with the latest earlier ``response`` for its URL, or null if none exists.

    Captures are sorted by URL and time and split into evenly sized range buckets, so a skewed URL
    spans several. Each bucket starts with the last response carried over from the preceding buckets.
    """
    sort_columns = ["url", "warc_date", "is_response", "record_id", "digest"]
    timeline = store(captures.withColumn("url", canonical_url(F.col("target_uri"))))
    buckets = RangeBuckets([], ["is_capture", *sort_columns])
    timeline = store(buckets.cut(timeline.withColumn("is_capture", F.lit(True))))
    response_struct = F.when(
        F.col("is_response"), F.struct(*sort_columns, "http_headers")
    )
    timeline = timeline.withColumn("response", response_struct)
    carryover_rows = (
        timeline.groupBy(*buckets.key)
        .agg(F.max("response").alias("response"))
        .withColumn("response", F.max("response").over(buckets.earlier))
        .withColumn("is_capture", F.lit(False))
    )
    response = F.col("response")
    is_match = (response.url == F.col("url")) & (
        response.warc_date < F.col("warc_date")
    )
    return (
        buckets.gather(timeline.unionByName(carryover_rows, allowMissingColumns=True))
        .withColumn(
            "response", F.last("response", ignorenulls=True).over(buckets.so_far)
        )
        .filter("NOT is_response")
        .withColumn("response", F.when(is_match, response))
    )


def _classify_revisits(revisits: DataFrame) -> DataFrame:
    response = F.col("response")
    revisit_headers = F.col("http_headers")
    validators_match = _validators_match(response.http_headers, revisit_headers)
    outcome = (
        F.when(F.isnull("url") | F.isnull("warc_date"), MISSING_URL_OR_DATE)
        .when(response.isNull(), NO_RESPONSE)
        .when(F.col("agree"), RESOLVED)
        .when(~F.col("agree"), VALIDATOR_MISMATCH)
        .otherwise(NO_VALIDATOR)
    )
    resolved_columns = {
        "digest": response.digest,
        "refers_to": response.record_id,
        "refers_to_date": response.warc_date,
        "http_headers": _merge_headers(response.http_headers, revisit_headers),
    }
    return (
        revisits.withColumn("agree", validators_match)
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "target_uri",
            F.col("url").alias("canonical_url"),
            "warc_date",
            "outcome",
            *(
                F.when(F.col("outcome") == RESOLVED, c).alias(name)
                for name, c in resolved_columns.items()
            ),
        )
    )


def _validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Compare ETags if the 304 has one, otherwise Last-Modified; return null if it has neither.

    A weak ETag matches a weak or strong ETag of the same value; a strong one matches only itself.
    """
    stored_etag = _first_header_value(stored_headers, "etag")
    revisit_etag = _first_header_value(revisit_headers, "etag")
    weak_etag = F.concat(F.lit("W/"), stored_etag)
    etags_match = revisit_etag.eqNullSafe(stored_etag) | revisit_etag.eqNullSafe(
        weak_etag
    )
    last_modified = _first_header_value(revisit_headers, "last-modified")
    return F.when(revisit_etag.isNotNull(), etags_match).when(
        last_modified.isNotNull(),
        last_modified.eqNullSafe(_first_header_value(stored_headers, "last-modified")),
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Merge in the headers a 304 may update, replacing all stored headers of the same name."""
    connection_options = F.split(
        F.lower(F.array_join(_header_values(revisit_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    allowed_updates = F.filter(
        revisit_headers,
        lambda header: ~F.lower(header["name"]).isin(
            *_HOP_BY_HOP_HEADERS, *_PAYLOAD_HEADERS
        )
        & ~F.array_contains(connection_options, F.lower(header["name"])),
    )

    def apply_updates(updates: Column) -> Column:
        updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
        unchanged = F.filter(
            stored_headers,
            lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
        )
        return F.concat(unchanged, updates)

    # Bind the updates to a lambda argument so they are evaluated once, not once per stored header.
    return F.transform(F.array(allowed_updates), apply_updates)[0]


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _first_header_value(headers: Column, name: str) -> Column:
    return F.get(_header_values(headers, name), 0)
