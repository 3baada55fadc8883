len(regexp_extract_all(title, '[A-Za-z]'))::INT AS title_letter_count,
length(title)::INT AS title_char_count
