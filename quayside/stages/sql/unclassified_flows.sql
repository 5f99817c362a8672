-- uses: label_flows
SELECT month, label, COLUMNS('_(ton|kusd)$')::DOUBLE FROM label_flows WHERE source = 'raw_category' AND directed
