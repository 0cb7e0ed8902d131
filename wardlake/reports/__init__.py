"""Built-in reports. Each takes a Spark session and a directory, and writes nothing to the lake.

``data_dir`` is either an existing lake, whose refined zone is read, or a source directory, which
is cleaned on the fly. Reports on the raw data take a ``source_dir`` instead.
"""
