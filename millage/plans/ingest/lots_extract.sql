SELECT * EXCLUDE (lotarea, bldgarea, numfloors) FROM lots
