SELECT * FROM ${search_messages} WHERE keyword <> '0'
