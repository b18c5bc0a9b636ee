"""Result lookups for download requests: id list parsing, the requested
samples of each request, latest statuses, payload parsing, latest-run file
listings, and the download / input file plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.ids import is_guid, normalise_guid, split_items
from seqbatch.functions.names import output_file_name, renamed_input, renamed_output


def id_items(requests: DataFrame) -> DataFrame:
    """Items of each non-null sample id list with validity and normal form."""
    items = requests.where(F.col("sample_ids").isNotNull()).select(
        "request_id", F.explode(split_items(F.col("sample_ids"))).alias("item"))
    return items.select("request_id", "item", is_guid(F.col("item")).alias("valid"),
                        normalise_guid(F.col("item")).alias("normalised"))


def latest_mapping(sample_mapping: DataFrame) -> DataFrame:
    """Per mapping file and remote id, the names of its highest row."""
    return (sample_mapping.groupBy("mapping_path", "remote_sample_name")
            .agg(F.max_by(F.struct("sample_name", "batch_name", "row_no"), F.col("row_no")).alias("m"))
            .select("mapping_path", "remote_sample_name", F.col("m.sample_name").alias("sample_name"),
                    F.col("m.batch_name").alias("batch_name"), F.col("m.row_no").alias("row_no")))


def request_problems(requests: DataFrame, sample_mapping: DataFrame) -> DataFrame:
    """Requests that cannot be served: bad_id, no_input or unknown_mapping."""
    bad = id_items(requests).groupBy("request_id").agg(F.bool_or(~F.col("valid")).alias("bad"))
    known = sample_mapping.select("mapping_path").distinct().withColumn("_known", F.lit(True))
    r = (requests.select("request_id", "sample_ids", "mapping_path")
         .join(bad, "request_id", "left").join(known, "mapping_path", "left"))
    error = (F.when(F.coalesce("bad", F.lit(False)), F.lit("bad_id"))
             .when(F.col("sample_ids").isNull() & F.col("mapping_path").isNull(), F.lit("no_input"))
             .when(F.col("sample_ids").isNull() & F.col("_known").isNull(), F.lit("unknown_mapping")))
    return r.select("request_id", error.alias("error")).where(F.col("error").isNotNull())


def requested_samples(requests: DataFrame, sample_mapping: DataFrame) -> DataFrame:
    """(request_id, sample_id, name, map_row) for every requested sample:
    normalised ids of a fully valid id list (named by the id), or the rows
    of the request's mapping file (named by local sample, last row wins)."""
    items = id_items(requests)
    ok = items.groupBy("request_id").agg(F.bool_and("valid").alias("ok")).where("ok")
    by_id = (items.join(ok, "request_id").select("request_id", F.col("normalised").alias("sample_id"))
             .distinct().select("request_id", "sample_id", F.col("sample_id").alias("name"),
                                F.lit(None).cast("int").alias("map_row")))
    by_map = (requests.where(F.col("sample_ids").isNull() & F.col("mapping_path").isNotNull())
              .select("request_id", "mapping_path")
              .join(latest_mapping(sample_mapping), "mapping_path")
              .select("request_id", F.col("remote_sample_name").alias("sample_id"),
                      F.col("sample_name").alias("name"), F.col("row_no").alias("map_row")))
    return by_id.unionByName(by_map)


def latest_status(sample_status: DataFrame) -> DataFrame:
    """Per sample: the latest fetch time, its status (at equal times a
    non-null status beats null; repeated rows are identical) and the number
    of distinct fetch times."""
    status_order = F.struct("fetched_at", F.col("status").isNotNull().alias("has_status"))
    return sample_status.groupBy("sample_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("status", status_order).alias("status"),
        F.count_distinct("fetched_at").alias("fetches"))


def latest_payload(sample_status: DataFrame) -> DataFrame:
    """Per sample the payload of the latest fetch; ties: longest payload,
    then the smallest in binary order."""
    latest = sample_status.groupBy("sample_id").agg(F.max("fetched_at").alias("fetched_at"))
    at_latest = sample_status.join(latest, ["sample_id", "fetched_at"])
    return (at_latest.groupBy("sample_id")
            .agg(F.min(F.struct((-F.length("payload")).alias("neg_len"), F.col("payload").cast("binary").alias("b"),
                                F.col("payload"))).alias("p"))
            .select("sample_id", F.col("p.payload").alias("payload")))


def payload_fields(sample_status: DataFrame) -> DataFrame:
    """Parsed payload fields per distinct fetch; ``parsed`` is true only for
    a payload that is one valid JSON object."""
    fetches = sample_status.dropDuplicates(["sample_id", "fetched_at"])
    schema = "status string, specimen_organism string, batch_id string, qc struct<reads: bigint>"
    one_value = F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    is_object = F.coalesce(one_value & F.json_object_keys("payload").isNotNull()
                           & F.try_parse_json("payload").isNotNull(), F.lit(False))
    parsed = F.from_json("payload", schema)
    out = fetches.select("sample_id", "fetched_at", "status", is_object.alias("parsed"), parsed.alias("j"))
    keep = F.col("parsed")
    json_status = F.when(keep, F.col("j.status"))
    return out.select(
        "sample_id", "fetched_at", "parsed", json_status.alias("json_status"),
        F.when(keep, F.col("j.specimen_organism")).alias("organism"),
        F.when(keep, F.col("j.qc.reads")).alias("reads"),
        F.when(keep, F.col("j.batch_id")).alias("batch_id"),
        json_status.eqNullSafe(F.col("status")).alias("agrees"))


def latest_listing_files(sample_listings: DataFrame) -> DataFrame:
    """Files of the latest listing per (sample_id, kind) (latest fetch, then
    highest listing_id), latest run only, each filename once."""
    latest = (sample_listings.groupBy("sample_id", "kind")
              .agg(F.max_by("files", F.struct("fetched_at", "listing_id")).alias("files")))
    files = latest.select("sample_id", "kind", F.explode("files").alias("f")).select(
        "sample_id", "kind", F.col("f.filename").alias("filename"), F.col("f.run_id").alias("run_id"))
    top = files.groupBy("sample_id", "kind").agg(F.max("run_id").alias("_max"))
    return (files.join(top, ["sample_id", "kind"]).where(F.col("run_id") == F.col("_max"))
            .select("sample_id", "kind", "filename", "run_id").distinct())


def wanted_names(requests: DataFrame) -> DataFrame:
    """Wanted file names of each request: split on ',', '' dropped, once."""
    names = requests.select("request_id", F.explode(F.split(F.col("filenames"), ",", -1)).alias("wanted"))
    return names.where(F.col("wanted") != "").distinct()


def download_files(requests: DataFrame, samples: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Result files to fetch per request and sample, with target names;
    input files are added for requests asking for inputs.

    Samples are joined once with their latest listings (both kinds).  A
    request with wanted names keeps an output file only when it is called
    ``<sample_id>_<name>`` for one of them: the name is taken out of the file
    name and looked up, so samples are never paired with every wanted name."""
    wanted = wanted_names(requests)
    any_wanted = wanted.select("request_id").distinct().withColumn("_filtered", F.lit(True))
    req = requests.select("request_id", "inputs", "rename")
    s = samples.join(req, "request_id").join(any_wanted, "request_id", "left")
    files = s.join(latest_files, "sample_id")
    name = F.when(F.col("filename").startswith(F.concat("sample_id", F.lit("_"))), F.substring("filename", F.length("sample_id") + 2, F.length("filename")))
    hit = files.withColumn("wanted", name).join(wanted.withColumn("_hit", F.lit(True)), ["request_id", "wanted"], "left")
    keep = (((F.col("kind") == "output") & (F.col("_filtered").isNull() | F.col("_hit").isNotNull()))
            | ((F.col("kind") == "input") & F.col("inputs")))
    both = (hit.where(keep).select("request_id", "sample_id", "name", "rename", "filename", "run_id")
            .dropDuplicates(["request_id", "sample_id", "filename"]))
    target = F.when(F.col("rename"), renamed_output(F.col("name"), F.col("filename"))) \
        .otherwise(output_file_name(F.col("filename")))
    return both.select("request_id", "sample_id", "filename", "run_id", target.alias("target"))


def skipped(requests: DataFrame, samples: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Requested (sample, wanted name) pairs without a file in the sample's
    latest output run."""
    wanted = wanted_names(requests)
    pairs = samples.select("request_id", "sample_id").distinct().join(wanted, "request_id")
    outputs = latest_files.where(F.col("kind") == "output").select("sample_id", "filename")
    found = pairs.join(outputs, (pairs.sample_id == outputs.sample_id)
                       & (outputs.filename == F.concat(pairs.sample_id, F.lit("_"), pairs.wanted)), "left_semi")
    return pairs.join(found, ["request_id", "sample_id", "wanted"], "left_anti") \
        .select("request_id", "sample_id", "wanted")


def without_results(samples: DataFrame, sample_listings: DataFrame) -> DataFrame:
    """Requested samples whose latest output listing is missing or holds no file."""
    latest = (sample_listings.where("kind = 'output'").groupBy("sample_id")
              .agg(F.max_by(F.size("files"), F.struct("fetched_at", "listing_id")).alias("files")))
    return (samples.join(latest, "sample_id", "left").where(F.coalesce(F.col("files") <= 0, F.lit(True)))
            .select("request_id", "sample_id", "name").distinct())


def input_targets(requests: DataFrame, samples: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Input files per request asking for inputs, with target names and a
    flag for targets that collide within the request."""
    req = requests.where("inputs").select("request_id", "rename")
    inputs = latest_files.where(F.col("kind") == "input").select("sample_id", "filename")
    rows = samples.join(req, "request_id").join(inputs, "sample_id")
    target = F.when(F.col("rename"), renamed_input(F.col("name"), F.col("filename"))).otherwise(F.col("filename"))
    rows = rows.select("request_id", "sample_id", "filename", target.alias("target"))
    counts = rows.groupBy("request_id", "target").agg(F.count("*").alias("_n"))
    return (rows.join(counts, ["request_id", "target"])
            .select("request_id", "sample_id", "filename", "target", (F.col("_n") > 1).alias("collision")))


def unmapped(sample_status: DataFrame, sample_mapping: DataFrame) -> DataFrame:
    """Fetched ids no mapping names ('unmapped') and mapped ids never
    fetched ('unfetched')."""
    fetched = sample_status.select("sample_id").distinct()
    mapped = sample_mapping.select(F.col("remote_sample_name").alias("sample_id")).distinct()
    return (fetched.join(mapped, "sample_id", "left_anti").withColumn("side", F.lit("unmapped"))
            .unionByName(mapped.join(fetched, "sample_id", "left_anti").withColumn("side", F.lit("unfetched"))))


def requested_name_counts(requests: DataFrame) -> DataFrame:
    """Distinct wanted names over all requests with the number of requests."""
    return (wanted_names(requests).groupBy(F.col("wanted").alias("name"))
            .agg(F.count("*").alias("requests")))
