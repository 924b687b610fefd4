SELECT idsite, identifier, new_identifier, method
FROM remapped_identifiers
SEMI JOIN identified_events USING (idsite, identifier)
