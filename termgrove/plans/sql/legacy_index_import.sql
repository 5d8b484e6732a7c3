WITH @LEGACY@
SELECT source_file, byte_offset, term, doc_id, weight, valid FROM legacy
