"""Reading and writing tables and files."""

from dinestar.sources.tables import (
    read_table, table_path, write_table, append_table, write_version, current_version, read_current,
    path_exists, is_folder, materialize, content_tag,
)
from dinestar.sources.csv_files import export_csv, export_single_file, read_export

__all__ = [
    "read_table", "table_path", "write_table", "append_table", "write_version", "current_version",
    "read_current", "path_exists", "is_folder", "materialize", "content_tag", "export_csv", "export_single_file", "read_export",
]
