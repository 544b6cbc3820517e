"""Query plans: the star schema, dashboard reports and analyses, each a
function from DataFrames to a DataFrame, plus a runner that reads the
store's tables from a folder."""
