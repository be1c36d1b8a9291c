SELECT * FROM {{archived}} JOIN {{title_symbols}} USING (title) WHERE collected_at IS NOT NULL
