"""End-to-end jobs.  Each job takes the Spark session and the folder that
holds the archive tables (``capture_records``, ``payload_records``,
``segment_responses``, ``warc_files``, ``site_list``, ``watch_urls``) and
returns a lazy DataFrame; jobs with a sink also write it."""
