-- A pattern for the white space around a text.
'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'
