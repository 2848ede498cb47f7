"""Readers for the archive files, the segmenter's answers, WARC files and
the site and watch lists."""
