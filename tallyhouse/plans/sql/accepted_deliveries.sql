SELECT delivered_on FROM ${delivered_lines} GROUP BY delivered_on HAVING bool_and(kind <> 'bad')
