SELECT identifier, record FROM dump_rows
