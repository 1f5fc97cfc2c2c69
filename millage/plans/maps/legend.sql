SELECT
    unnest(range(9))::INTEGER AS band,
    unnest([0, 0.003, 0.007, 0.010, 0.015, 0.025, 0.035, 0.045, 1])::DOUBLE AS bound,
    unnest(['#000000', '#137900', '#449500', '#83B000', '#CAC600', '#E3A100', '#E86610', '#ED3020', '#F12F4D'])
        AS colour
