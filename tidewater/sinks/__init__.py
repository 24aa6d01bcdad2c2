"""Writers: tables, text files, topics, console and stage metrics."""
