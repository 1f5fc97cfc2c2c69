SELECT * FROM abatements WHERE taxyr = '2025'
