from spokeline.cli import main

raise SystemExit(main())
