"""Writers: household CSV folders, result lines, feeds."""
