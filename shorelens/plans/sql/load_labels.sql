SELECT * FROM vocabularies
