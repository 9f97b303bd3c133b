"""Writers: ORC tables, capped table files, graph text shards, people, compaction."""
