SELECT * FROM formatted
